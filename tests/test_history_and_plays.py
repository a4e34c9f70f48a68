"""Label versions, training-set changes, spike plays and clip summaries on small tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelscope.operators import history, text
from reelscope.operators.annotations import upsert_segment_labels
from reelscope.plans import catalog, media
from reelscope.plans.catalog import ok_annotations
from reelscope.sources.tables import Tables
from tables import T0, annotation, frame, video, write_tables


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def test_versions_rebuild_the_labels_of_any_moment(spark, odd_dir):
    t = Tables(spark, odd_dir)
    ok = ok_annotations(t).cache()
    versions = history.label_history(ok).cache()
    for share in (0.0, 0.3, 0.7, 1.0):
        moment = ok.select(F.percentile(F.unix_micros("submitted_at"), share)).first()[0]
        moment = F.timestamp_micros(F.lit(int(moment)))
        then = versions.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
        expected = upsert_segment_labels(ok.where(F.col("submitted_at") <= moment))
        columns = ["media_id", "start_ms", "end_ms", "label"]
        assert sorted(map(tuple, then.select(*columns).collect())) == sorted(map(tuple, expected.select(*columns).collect()))


def test_a_label_that_comes_back_is_a_new_version(spark, tmp_path):
    said = [(1, "ACE", 0), (2, "ACE", 1), (3, "Clutch", 2), (4, "ACE", 3), (6, "ACE", 4), (5, "Clutch", 4)]
    folder = write_tables(spark, str(tmp_path), videos=[video("v")], annotations=[
        annotation(i, "v.webm", "0:00:01", "0:00:05", label, submitted_at=at(h)) for i, label, h in said])
    rows = catalog.label_history(spark, folder).orderBy("valid_from").collect()
    assert [(r.label, r.valid_from, r.valid_to) for r in rows] == [("ACE", at(0), at(2)), ("Clutch", at(2), at(3)), ("ACE", at(3), None)]


def test_training_set_changes(spark, tmp_path):
    clock = lambda s: f"0:00:{s:02d}"
    said = [(1, 0, 5, "ACE", 0), (2, 0, 5, "Clutch", 5), (3, 10, 15, "ACE", 0), (4, 10, 16, "ACE", 5), (5, 20, 25, "ACE", 0),
            (6, 30, 35, "ACE", 5), (7, 40, 45, "ACE", 0), (8, 40, 59, "ACE", 5), (9, 50, 51, "ACE", 0)]
    frames = [frame("v", i, 1000 * i, ingested_at=at(9 if i == 21 else 0)) for i in range(45)] + [frame("v", 21, 21000, ingested_at=at(3))]
    frames = [f for f in frames if f[1] < 40] + [frame("v", 41, 41000, emb=[1.0])]   # no valid frame from 40 s on
    folder = write_tables(spark, str(tmp_path), videos=[video("v")], frame_vectors=frames, annotations=[
        annotation(i, "v.webm", clock(a), clock(b), label, submitted_at=at(h)) for i, a, b, label, h in said])
    when = [f"{at(h):%Y-%m-%d %H:%M:%S}" for h in (1, 6)]
    changes = lambda a, b: {r.start_ms // 1000: r for r in catalog.training_set_diff(spark, folder, a, b).collect()}
    rows = changes(*when)
    assert {s: r.change for s, r in rows.items()} == {0: "label", 10: "end", 20: "frames", 30: "added"}
    assert (rows[20].old_frames, rows[20].new_frames, rows[10].old_end_ms, rows[10].new_end_ms) == (4, 5, 15000, 16000)
    back = changes(*reversed(when))
    assert {s: r.change for s, r in back.items()} == {0: "label", 10: "end", 20: "frames", 30: "removed"}
    assert (back[0].old_label, back[0].new_label) == ("Clutch", "ACE") and changes(when[0], when[0]) == {}


def test_spike_plays(spark):
    # Made-up screen text; the last planting stays on screen for several frames.
    seen = [(0, "SPIKE PLANTED"), (5, "planted"), (20, "Defused"), (21, "planted defused"), (66, "spike planted"), (67, "PLANTED!"),
            (111, "planted"), (112, "planted"), (300, "defused"), (400, "implanted")]
    frames = spark.createDataFrame([("v", f"{s}.jpg", 1000 * s) for s, _ in seen], "media_id string, frame_file string, pts_ms long")
    texts = spark.createDataFrame([("v", f"{s}.jpg", t) for s, t in seen] + [("v", "x.jpg", "planted")], "media_id string, frame_file string, text string")
    rows = text.spike_plays(texts, frames).orderBy("play_no").collect()
    assert [(r.play_no, r.start_ms // 1000, r.end_ms // 1000, r.defused) for r in rows] == [
        (1, 0, 20, True), (2, 21, 66, False), (3, 67, 112, False)]


def test_clip_summaries(spark, tmp_path):
    folder = write_tables(
        spark, str(tmp_path), videos=[video("v")], frame_vectors=[frame("v", 0, 1000)], frame_text=[("v", "frame_0001.jpg", "made-up text")],
        annotations=[annotation(i, "v.webm", f"0:00:0{i}", "0:00:09", label) for i, label in enumerate(["broken ", "ACE", "quiet"], 1)])

    def factory():
        def generate(clip):
            if clip["label"] == "broken ":
                raise RuntimeError("no answer")
            return " \n" if clip["label"] == "quiet" else f" {clip['game']} {clip['label']} {clip['start_ms']} {clip['ocr_text']!r}\n"
        return generate

    rows = {r.label: r for r in media.summarize_clips(spark, folder, factory).collect()}
    assert rows["ACE"].summary == "ranked ACE 2000 ''" and rows["ACE"].error is None
    assert rows["broken "].summary is None and "no answer" in rows["broken "].error
    assert rows["quiet"].summary is None and rows["quiet"].error
