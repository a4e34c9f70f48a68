"""Held-out evaluation, tuning, and the stored multimodal model against a NumPy computation."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscope.operators import features as fe
from reelscope.operators import models as mo
from reelscope.plans import modeling
from reelscope.plans.catalog import ok_annotations
from reelscope.sources.tables import Tables
from tables import annotation, frame, video, write_tables


def test_every_segment_is_predicted_by_a_model_that_never_saw_its_video(spark, mid_dir, tmp_path):
    rows = modeling.heldout_evaluation(spark, mid_dir, report_path=f"{tmp_path}/report").collect()
    t = Tables(spark, mid_dir)
    expected = fe.stored_audio_features(ok_annotations(t), t.segment_audio, t.frame_vectors)
    assert Counter(r.ann_id for r in rows) == Counter(r.ann_id for r in expected.collect()) and len(rows) >= 400
    folds = {}
    for r in rows:
        folds.setdefault(r.media_id, set()).add(r.fold)
    assert all(len(f) == 1 for f in folds.values()) and {f for one in folds.values() for f in one} == set(range(5))
    labels = Counter(r.label for r in rows)
    assert {r.pred for r in rows} <= set(labels)
    assert sum(r.pred == r.label for r in rows) / len(rows) >= 0.2 + max(labels.values()) / len(rows)
    assert spark.read.text(f"{tmp_path}/report").count() > 3


def test_a_fold_has_no_influence_on_its_own_model(spark):
    """Changing the labels of one fold changes nothing in the model that leaves it out."""
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=4).tolist(), i % 2, i % 3) for i in range(90)]
    schema = "ann_id long, features array<double>, label_idx long, fold long"
    changed = [(i, x, 1 - y if fold == 1 else y, fold) for i, x, y, fold in rows]
    cfg = mo.TrainConfig(hidden=5, epochs=2)
    one, other = (mo.train_side_by_side(spark, spark.createDataFrame(r, schema), ["a", "b"], [(cfg, 0), (cfg, 1)]) for r in (rows, changed))
    assert all(np.allclose(a, b) for a, b in zip(one[1].model.weights, other[1].model.weights))
    assert not np.allclose(one[0].model.weights[0], other[0].model.weights[0])


def test_epoch_metrics_describe_the_rows_before_each_update(spark):
    """One batch holds all rows, so the first epoch measures the untrained model."""
    rng = np.random.default_rng(4)
    x, y = rng.normal(size=(40, 3)), rng.integers(0, 2, 40)
    rows = spark.createDataFrame([(i, x[i].tolist(), int(y[i])) for i in range(40)], "ann_id long, features array<double>, label_idx long")
    cfg = mo.TrainConfig(hidden=None, epochs=2, batch_size=40, seed=3)
    start = mo.train_classifier(spark, rows, ["a", "b"], mo.TrainConfig(hidden=None, epochs=0, seed=3)).model
    z = x @ start.weights[0].T + start.biases[0]
    loss = -np.log(np.exp(z)[np.arange(40), y] / np.exp(z).sum(axis=1)).mean()
    first = mo.train_classifier(spark, rows, ["a", "b"], cfg).epochs[0]
    assert first["mean_loss"] == pytest.approx(loss) and first["accuracy"] == pytest.approx((z.argmax(axis=1) == y).mean())


def test_tuning_keeps_the_best_model(spark, small_dir, tmp_path):
    rows = modeling.tune_classifier(spark, small_dir, hidden=(8, 4), rates=(0.001, 0.01), folds=2, model_path=f"{tmp_path}/m").collect()
    assert [(r.hidden, r.rate) for r in rows] == [(4, 0.001), (4, 0.01), (8, 0.001), (8, 0.01)]
    best = [r for r in rows if r.best]
    assert len(best) == 1 and best[0] == next(r for r in rows if r.correct == max(r.correct for r in rows))
    assert all(r.accuracy == r.correct / r.n for r in rows)
    weights, _, order = mo.read_model_tables(spark, f"{tmp_path}/m")
    assert weights.where("layer = 0").count() == best[0].hidden and order.count() == 36


def numpy_scores(t, media_ids):
    """Logits of the stored multimodal model, worked out from the tables' rows."""
    terms = sorted(t.fusion_terms.collect(), key=lambda r: r.term_idx)
    weights = sorted(t.fusion_weights.collect(), key=lambda r: r.label_idx)
    levels = {r.media_id: r.mel_db for r in t.video_audio.collect()}
    vectors, texts = {}, {}
    for r in t.frame_vectors.collect():
        if r.embedding is not None and len(r.embedding) == 16 and None not in r.embedding:
            vectors.setdefault(r.media_id, {})[r.frame_idx] = r.embedding
    for r in t.frame_text.collect():
        texts.setdefault(r.media_id, []).append(r.text or "")
    found = {}
    for m in media_ids:
        if m in levels and m in vectors:
            words = Counter(re.findall(r"\w{2,}", " ".join(texts.get(m, [])).lower()))
            said = np.array([words[r.term] * r.idf for r in terms])
            x = np.concatenate([np.mean(list(vectors[m].values()), axis=0), levels[m], said / (np.linalg.norm(said) or 1)])
            found[m] = np.array([np.dot(r.w, x) + r.bias for r in weights])
    return found, [r.label for r in weights]


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_stored_multimodal_model_equals_numpy(spark, request, folder, tmp_path):
    folder = request.getfixturevalue(folder)
    t = Tables(spark, folder)
    labelled = [(r.ann_id, r.media_id, r.label) for r in ok_annotations(t).collect()]
    videos = {r.media_id for r in t.videos.collect()}
    scores, classes = numpy_scores(t, videos)
    modeling.evaluate_multimodal_model(spark, folder, f"{tmp_path}/rows", f"{tmp_path}/grid", f"{tmp_path}/report").collect()
    found = {(r.ann_id, r.label, r.pred) for r in spark.read.parquet(f"{tmp_path}/rows").collect()}
    assert found == {(a, label, classes[int(scores[m].argmax())]) for a, m, label in labelled if m in scores}
    assert spark.read.parquet(f"{tmp_path}/grid").agg(F.sum("n")).first()[0] == spark.read.parquet(f"{tmp_path}/rows").count()

    new = {r.media_id: r for r in modeling.classify_new_videos(spark, folder).collect()}
    assert set(new) == set(scores) - {m for _, m, _ in labelled} != set()
    for m, r in new.items():
        z = np.exp(scores[m] - scores[m].max())
        assert r.pred == classes[int(z.argmax())] and r.prob == pytest.approx(z.max() / z.sum(), rel=1e-6)


def test_large_logits_and_unknown_labels(spark, tmp_path):
    levels = [5000.0] * 64
    folder = write_tables(
        spark, str(tmp_path), videos=[video("v1"), video("v2")], frame_vectors=[frame("v1", 0, 0), frame("v2", 0, 0)],
        video_audio=[("v1", levels), ("v2", levels)], fusion_terms=[(0, "ace", 1.0)], annotations=[annotation(1, "v1.webm", "0:00:01", "0:00:02", "ace")],
        fusion_weights=[(0, "ACE", [1.0] * 81, 0.0), (1, "Clutch", [1.0] * 81, 0.0)])
    new = modeling.classify_new_videos(spark, folder).collect()
    assert [(r.media_id, r.pred, r.prob) for r in new] == [("v2", "ACE", 0.5)]
    report = {r.row_name: r for r in modeling.evaluate_multimodal_model(spark, folder).collect()}
    assert (report["ace"].precision, report["ace"].recall, report["ace"].f1, report["ace"].support) == (0, 0, 0, 1)


def test_width_must_match_the_weights(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), videos=[video("v")], frame_vectors=[frame("v", 0, 0)], video_audio=[("v", [0.0] * 64)],
                          fusion_terms=[(0, "ace", 1.0)], fusion_weights=[(0, "ACE", [1.0] * 80, 0.0)])
    with pytest.raises(Exception, match="wrong length"):
        modeling.classify_new_videos(spark, folder).collect()
