"""Segments, sampling and range logic on small hand-built tables with odd rows."""

from __future__ import annotations

import pytest

from reelscope.plans import catalog, media
from tables import annotation, frame, video, write_tables


@pytest.fixture(scope="module")
def case(spark, tmp_path_factory):
    videos = [video("v1", duration_ms=25_000, fps=2.0),
              video("v2", duration_ms=None, fps=0.0),         # length from frames, rate unknown
              video("v3", duration_ms=None, fps=29.97),       # no frames, no length
              video("v4", duration_ms=10_000, fps=60.0)]
    frames = [frame("v1", i, 500 * i) for i in range(50)]      # 2 per second, 0..24.5 s
    frames.append(frame("v1", 7, 3500))                        # re-delivered copy
    frames.append(frame("v1", 50, 24_999, emb=[1.0] * 15))     # malformed vector
    frames += [frame("v2", 0, 0), frame("v2", 1, 900), frame("v2", 2, 5100)]
    frames += [frame("v4", i, 1000 * i // 60) for i in range(0, 600, 7)]
    anns = [annotation(1, "v1.webm", "0:00:02", "0:00:05", "ACE"),
            annotation(2, "v1.webm", "0:00:04", "0:00:06", "Clutch"),   # overlaps 1
            annotation(3, "v1.webm", "0:00:05", "0:00:07", "ACE"),      # touches 1
            annotation(4, "v1.webm", "0:00:09", "0:00:08", "ACE"),      # inverted
            annotation(5, " v1.webm ", "0:00:02", "0:00:05", "ACE"),    # repeat of 1, padded name
            annotation(6, "v1.webm", "0:00:20", "1:2", "ACE"),          # malformed end
            annotation(7, "nope.mp4", "0:00:01", "0:00:02", "ACE"),     # unknown video
            annotation(8, "v1.webm", "0:00:10", "0:00:12", None),       # no label
            annotation(9, "v1.webm", "0:00:20", "0:01:00", "Multi_K")]  # runs past the end
    folder = write_tables(spark, str(tmp_path_factory.mktemp("timeline")),
                          videos=videos, frame_vectors=frames, annotations=anns)
    return folder


def test_statuses(spark, case):
    status = {r.ann_id: r.status for r in catalog.ingest_annotations(spark, case).collect()}
    assert status == {1: "ok", 2: "ok", 3: "ok", 4: "inverted", 5: "ok", 6: "bad_time",
                      7: "unknown_video", 8: "no_label", 9: "ok"}


def test_cut_segments_bounds_and_overlaps(spark, case):
    rows = media.cut_segments(spark, case).collect()
    by_seg = {}
    for r in rows:
        by_seg.setdefault((r.start_ms, r.end_ms, r.label), []).append(r)
    # Repeats of one range are cut once; the frame at 5000 ms ends range 1 and starts range 3.
    assert sorted(r.pts_ms for r in by_seg[(2000, 5000, "ACE")]) == list(range(2000, 5000, 500))
    assert sorted(r.pts_ms for r in by_seg[(5000, 7000, "ACE")]) == [5000, 5500, 6000, 6500]
    assert sorted(r.rel_ms for r in by_seg[(4000, 6000, "Clutch")]) == [0, 500, 1000, 1500]
    assert {r.segment_id for r in by_seg[(2000, 5000, "ACE")]} == {"v1_0-00-02"}
    # The range past the end keeps the frames it has, including the malformed one.
    assert max(r.pts_ms for r in by_seg[(20_000, 60_000, "Multi_K")]) == 24_999


def test_fixed_segments(spark, case):
    segs = {(r.media_id, r.seg_idx): r for r in media.fixed_segments(spark, case).collect()}
    assert [(r.start_ms, r.end_ms) for k, r in sorted(segs.items()) if k[0] == "v1"] == \
        [(0, 10_000), (10_000, 20_000), (20_000, 25_000)]
    assert [segs[("v1", k)].n_frames for k in range(3)] == [20, 20, 10]   # copy once, bad vector out
    assert segs[("v1", 0)].segment_id == "seg_0000"
    assert [(r.start_ms, r.end_ms) for k, r in sorted(segs.items()) if k[0] == "v2"] == [(0, 5101)]
    assert not [k for k in segs if k[0] == "v3"]


def test_fixed_segments_assign_each_frame_once(spark, case):
    for seconds in (5, 7, 30):
        total = sum(r.n_frames for r in media.fixed_segments(spark, case, seconds)
                    .filter("media_id = 'v1'").collect())
        assert total == 50


def test_resample_repeats_over_empty_slots(spark, case):
    rows = {r.slot: r for r in media.resample_frames_by_time(spark, case)
            .filter("media_id = 'v2'").collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4, 5]
    assert (rows[1].frame_idx, rows[1].repeated) == (1, False)
    assert [(rows[s].frame_idx, rows[s].repeated) for s in (2, 3, 4)] == [(1, True)] * 3
    assert (rows[5].frame_idx, rows[5].t_ms) == (2, 5000)


def test_strides(spark, case):
    rows = media.sample_frames_by_stride(spark, case).collect()
    stride = {r.media_id: r.stride for r in rows}
    assert stride == {"v1": 2, "v2": 1, "v4": 60}
    v1 = sorted((r.frame_idx, r.new_idx) for r in rows if r.media_id == "v1")
    assert v1[:3] == [(0, 0), (2, 1), (4, 2)]


def test_coverage_counts_overlaps_once(spark, case):
    row = {r.media_id: r for r in catalog.annotation_coverage(spark, case).collect()}["v1"]
    # [2,5) u [4,6) u [5,7) u [2,5) = [2,7); [20,60) clipped to [20,25).
    assert (row.n_ranges, row.covered_ms) == (5, 10_000)
    assert row.share == pytest.approx(0.4)


def test_conflicts(spark, case):
    pairs = {(r.ann_a, r.ann_b): r.overlap_ms for r in catalog.annotation_conflicts(spark, case).collect()}
    # 1 and 3 touch only; 1 and 5 share a label.
    assert pairs == {(1, 2): 1000, (2, 3): 1000, (2, 5): 1000}


def test_frame_gaps(spark, case):
    gaps = [(r.from_idx, r.to_idx, r.gap_ms) for r in media.frame_gap_report(spark, case).collect()
            if r.media_id == "v2"]
    assert gaps == [(1, 2, 4200)]


def test_segment_label_purity(spark, case):
    rows = {(r.seg_idx, r.label): r for r in catalog.segment_label_purity(spark, case).collect()
            if r.media_id == "v1"}
    # ACE: [2,5) u [5,7) = [2,7) in segment 0; Clutch [4,6); Multi_K [20,60) clipped to [20,25).
    assert (rows[(0, "ACE")].covered_ms, rows[(0, "ACE")].share) == (5000, 0.5)
    assert rows[(0, "Clutch")].covered_ms == 2000
    assert (rows[(2, "Multi_K")].covered_ms, rows[(2, "Multi_K")].share) == (5000, 1.0)
    assert set(rows) == {(0, "ACE"), (0, "Clutch"), (2, "Multi_K")}


def test_range_join_has_no_cartesian_product(spark, case):
    for plan in (media.cut_segments(spark, case), catalog.annotation_conflicts(spark, case)):
        text = plan._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
