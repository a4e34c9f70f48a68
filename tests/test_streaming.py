"""Streaming ingestion: exactly-once results across restarts and late files."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from reelscope.streaming import frames as st

T0 = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def _write(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows))
    table = pa.table({
        "media_id": pa.array(cols[0], pa.string()),
        "frame_idx": pa.array(cols[1], pa.int64()),
        "pts_ms": pa.array(cols[2], pa.int64()),
        "frame_file": pa.array(cols[3], pa.string()),
        "embedding": pa.array(cols[4], pa.list_(pa.float32())),
        "ingested_at": pa.array(cols[5], pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(table, os.path.join(folder, name))


def _row(mid, idx, minute, emb=None):
    return (mid, idx, 500 * idx, f"frame_{idx + 1:04d}.jpg",
            [0.5] * 16 if emb is None else emb, T0 + dt.timedelta(minutes=minute, seconds=idx % 50))


def test_ingest_survives_restart_and_late_files(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = [_row("a", i, 0) for i in range(20)] + [_row("b", i, 1) for i in range(5)]
    first += [_row("a", 3, 0), _row("b", 9, 1, emb=[1.0] * 15), _row("b", 10, 1, emb=None)]
    first[-1] = ("b", 10, 5000, "frame_0011.jpg", None, T0)
    _write(src, "part-0.parquet", first)
    got = st.frame_stream_ingest(spark, src, out, ckpt)
    assert got.count() == 25
    # A restart with nothing new changes nothing.
    assert st.frame_stream_ingest(spark, src, out, ckpt).count() == 25
    # A late file: re-deliveries of known frames, new frames, one bad row.
    late = [_row("a", i, 90) for i in range(15, 25)] + [_row("c", 0, 300, emb=[None] + [1.0] * 15)]
    _write(src, "part-1.parquet", late)
    final = st.frame_stream_ingest(spark, src, out, ckpt)
    keys = [(r.media_id, r.frame_idx) for r in final.collect()]
    assert len(keys) == len(set(keys)) == 30
    reasons = sorted(r.reason for r in st.read_rejects(spark, out).collect())
    assert reasons == ["null_element", "null_embedding", "wrong_length"]


def test_arrivals_count_each_frame_once(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    rows = [_row("a", i, 0) for i in range(10)] + [_row("a", i, 2) for i in range(10, 14)]
    rows += [_row("a", 0, 0)]                        # a copy in the same minute
    _write(src, "part-0.parquet", rows)
    first = {(r.media_id, r.minute): r.n_frames
             for r in st.frame_arrivals_per_minute(spark, src, out, ckpt).collect()}
    assert sorted(first.values()) == [4, 10]
    _write(src, "part-1.parquet", [_row("a", 20, 5), _row("a", 1, 0)])
    second = {(r.media_id, r.minute): r.n_frames
              for r in st.frame_arrivals_per_minute(spark, src, out, ckpt).collect()}
    assert sorted(second.values()) == [1, 4, 10]


def test_arrivals_take_the_earliest_time_of_a_frame(spark, tmp_path):
    """Whatever the order of delivery: later copies may come first, and in an earlier run."""
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    minutes = lambda: sorted(((r.minute.minute, r.n_frames) for r in st.frame_arrivals_per_minute(spark, src, out, ckpt).collect()))
    _write(src, "part-0.parquet", [_row("a", 0, 7), _row("a", 0, 3), _row("a", 1, 7)])
    assert minutes() == [(3, 1), (7, 1)]
    _write(src, "part-1.parquet", [_row("a", 0, 5), _row("a", 1, 3)])
    assert minutes() == [(3, 2)]
    assert minutes() == [(3, 2)]


def test_stream_jobs_read_both_table_layouts(spark, tmp_path, small_dir):
    from reelscope.plans import streams
    from tables import frame, write_tables
    # A folder of part files, as Spark writes tables.
    folder = write_tables(spark, str(tmp_path), frame_vectors=[frame("v", i, 500 * i) for i in range(6)])
    assert streams.frame_stream_ingest(spark, folder, out_dir=str(tmp_path / "a")).count() == 6
    # One file per table, picked out of the folder by name.
    n = spark.read.parquet(f"{small_dir}/frame_vectors.parquet").dropDuplicates(["media_id", "frame_idx"]) \
        .filter("size(embedding) = 16 AND NOT exists(embedding, x -> x IS NULL)").count()
    assert streams.frame_stream_ingest(spark, small_dir, out_dir=str(tmp_path / "b")).count() == n
