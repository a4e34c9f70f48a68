"""Files written by the jobs read back to the same rows."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from reelscope.operators import annotations as ann
from reelscope.operators import text as tx
from reelscope.plans import catalog, media, modeling
from reelscope.sources.tables import Tables, read_annotation_csv, read_cut_list
from tables import annotation, video, write_tables


def _same(a, b):
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


@pytest.fixture(scope="module")
def text_case(spark, tmp_path_factory):
    # Made-up recognizer output with the awkward characters the CSV and JSON
    # writers must survive.
    texts = [("v1", "frame_0001.jpg", '  He said "ACE", then\nleft\f'),
             ("v1", "frame_0002.jpg", None),
             ("v1", "frame_0003.jpg", " \n\t "),
             ("v1", "frame_0004.jpg", "NA"),
             ("v2", "frame_0001.jpg", "Ünïcödé, カタカナ и кириллица"),
             ("v2", "frame_0002.JPG", "x2,  x3")]
    anns = [annotation(1, "v1.webm", "0:00:01", "0:00:02", "ACE"),
            annotation(2, "v2.mp4 ", "0:00:01", "0:00:03", "Clutch"),
            annotation(3, "v9.mkv", "0:00:01", "0:00:03", None)]
    return write_tables(spark, str(tmp_path_factory.mktemp("text")),
                        videos=[video("v1"), video("v2", ext="mp4")],
                        frame_text=texts, annotations=anns)


def test_attached_csv_round_trip(spark, text_case, tmp_path):
    out = str(tmp_path / "attached")
    written = media.attach_text(spark, text_case, out_path=out)
    back = tx.read_attached_csv(spark, out)
    assert _same(written, back)
    texts = {r.ann_id: r.ocr_text for r in back.collect()}
    assert texts[1] == 'He said "ACE", then\nleft NA'
    assert texts[3] == ""


def test_long_text_of_many_annotations_is_stored_once(spark, tmp_path):
    words = spark.range(100).select(F.lit("long").alias("media_id"), F.format_string("%06d.jpg", "id").alias("frame_file"),
                                    F.expr("array_join(transform(sequence(1, 300), i -> sha2(cast(id * 300 + i as string), 256)), ' ')").alias("text"))
    annotations = spark.range(300).select(F.col("id").alias("ann_id"), F.lit("long.mp4").alias("video_name"),
                                          *[F.lit("x").alias(c) for c in ("start_time", "end_time", "label")])
    tx.attach_text(annotations, words).write.parquet(str(tmp_path / "attached"))
    back = spark.read.parquet(str(tmp_path / "attached"))
    text = " ".join(r.text for r in words.orderBy("frame_file").collect())
    assert back.groupBy(F.sha2("ocr_text", 256)).count().collect() == [(hashlib.sha256(text.encode()).hexdigest(), 300)]
    stored = sum(f.stat().st_size for f in (tmp_path / "attached").glob("*.parquet"))
    assert stored < 10 * len(text)


def test_frame_text_map_json_round_trip(spark, text_case, tmp_path):
    direct = media.frame_text_maps(spark, text_case)
    back = media.frame_text_maps(spark, text_case, out_path=str(tmp_path / "maps"))
    assert _same(direct, back)
    v1 = {r.media_id: r for r in back.collect()}["v1"]
    assert v1.n == 4 and v1.texts["frame_0002.jpg"] == "" and v1.texts["frame_0004.jpg"] == "NA"


def test_clean_text_strips_all_white_space(spark, text_case):
    rows = {(r.media_id, r.frame_file): r for r in media.clean_frame_text(spark, text_case).collect()}
    assert rows[("v1", "frame_0001.jpg")].text == 'He said "ACE", then\nleft'
    assert rows[("v1", "frame_0003.jpg")].blank is True
    assert rows[("v1", "frame_0002.jpg")].text == ""


def test_empty_vocabulary_gives_zero_vectors(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), videos=[video("v1")],
                          annotations=[annotation(1, "v1.webm", "0:00:01", "0:00:02", "ACE")],
                          frame_text=[("v1", "frame_0001.jpg", "a b c !")])
    assert media.tfidf_vocabulary(spark, folder).count() == 0
    (row,) = media.tfidf_vectors(spark, folder).collect()
    assert list(row.vec) == [0.0] * 100


def test_cut_list_is_headerless_tsv(spark, tmp_path):
    out = str(tmp_path / "cuts")
    cuts = catalog.cut_list(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001", out_path=out)
    back = spark.read.schema("file_name string, start_time string, end_time string") \
        .option("sep", "\t").csv(out)
    assert _same(cuts.select("file_name", "start_time", "end_time"), back)


def test_ingest_writes_clean_and_quarantine(spark, odd_dir, tmp_path):
    clean, bad = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    result = catalog.ingest_annotations(spark, odd_dir, clean_path=clean, quarantine_path=bad)
    n_ok = result.filter("status = 'ok'").count()
    assert spark.read.parquet(clean).count() == n_ok
    assert spark.read.parquet(bad).filter("status = 'ok'").count() == 0
    assert spark.read.parquet(bad).count() == result.count() - n_ok


def test_segments_partitioned_by_label(spark, small_dir, tmp_path):
    out = str(tmp_path / "segments")
    rows = media.cut_segments(spark, small_dir, out_path=out)
    back = spark.read.parquet(out)
    assert _same(rows.select(*sorted(rows.columns)), back.select(*sorted(rows.columns)))
    assert any(name.startswith("label=") for name in os.listdir(out))


def test_sequence_store_round_trip(spark, small_dir, tmp_path):
    out = str(tmp_path / "store")
    direct = media.stack_frame_sequence(spark, small_dir, store_path=out)
    from reelscope.operators import frames as fr
    assert _same(direct, fr.read_sequence_store(spark, out))


def test_wide_export_round_trip(spark, mid_dir, tmp_path):
    out = str(tmp_path / "wide")
    direct = modeling.wide_feature_export(spark, mid_dir)
    back = modeling.wide_feature_export(spark, mid_dir, out_path=out)
    assert _same(direct, back)
    assert len(back.columns) == 3 + 20 + 16


def test_report_text_artifact(spark, mid_dir, tmp_path):
    out = str(tmp_path / "report")
    report = modeling.classification_report(spark, mid_dir, text_path=out)
    lines = spark.read.text(out).collect()
    assert len(lines) == report.count() + 1
    assert "precision" in lines[0].value


def test_label_merge_is_order_independent(spark, mid_dir):
    ok = catalog.ok_annotations(Tables(spark, mid_dir))
    a, b = ok.filter("ann_id % 2 = 0"), ok.filter("ann_id % 2 = 1")
    keep = ["media_id", "start_ms", "end_ms", "label", "ann_id", "versions", "conflict"]
    one = ann.merge_segment_labels(ann.curated_from_submissions(a), b).select(*keep)
    two = ann.merge_segment_labels(ann.curated_from_submissions(b), a).select(*keep)
    at_once = ann.upsert_segment_labels(ok)
    assert _same(one, two) and _same(one, at_once)
    again = ann.merge_segment_labels(ann.merge_segment_labels(ann.curated_from_submissions(a), b),
                                     b.limit(0)).select(*keep)
    assert _same(again, at_once)


def test_cut_list_reads_back(spark, small_dir, tmp_path):
    cuts = catalog.cut_list(spark, small_dir).select("file_name", "start_time", "end_time")
    ann.write_cut_list(cuts, str(tmp_path / "cuts"))
    assert _same(read_cut_list(spark, str(tmp_path / "cuts")), cuts)


def test_annotation_csv_with_byte_order_mark_and_windows_line_ends(spark, tmp_path):
    # Made-up label sheet, as a spreadsheet program would save it.
    sheet = tmp_path / "labels.csv"
    sheet.write_bytes('\ufeffvideo_name,start_time,end_time,label\r\n'
                      'v1.webm,0:00:05,0:00:09,"double ""K"", late"\r\nv2.webm,0:01:00,0:01:04,ace'.encode())
    rows = read_annotation_csv(spark, str(sheet))
    assert rows.columns == ["video_name", "start_time", "end_time", "label"]
    assert [tuple(r) for r in rows.collect()] == [("v1.webm", "0:00:05", "0:00:09", 'double "K", late'),
                                                 ("v2.webm", "0:01:00", "0:01:04", "ace")]
