"""Metrics, stored-model scoring and training laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from reelscope.operators import models as mo
from reelscope.plans import modeling

# The one published report: true class by predicted class, three classes.
GOLDEN = {("ACE", "ACE"): 54, ("ACE", "Clutch"): 9,
          ("Clutch", "ACE"): 25, ("Clutch", "Clutch"): 20,
          ("Multi_K", "ACE"): 35, ("Multi_K", "Clutch"): 15}


def _pred_rows(spark, cells):
    rows = [(t, p) for (t, p), n in cells.items() for _ in range(n)]
    return spark.createDataFrame(rows, "label string, pred string")


def _stored(spark, mid_dir):
    from reelscope.sources.tables import Tables
    return modeling.stored_model(Tables(spark, mid_dir))


def _forward(model, x):
    h = np.asarray(x, dtype=np.float64)
    for i, (W, b) in enumerate(zip(model.weights, model.biases)):
        h = W @ h + b
        if i < len(model.weights) - 1:
            h = np.maximum(h, 0)
    return h


def test_predict_matches_numpy_forward_pass(spark, mid_dir):
    model = _stored(spark, mid_dir)
    rng = np.random.default_rng(3)
    xs = [[float(v) for v in rng.normal(0, 3, model.n_inputs)] for _ in range(200)]
    xs.append([0.0] * model.n_inputs)
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "ann_id long, features array<double>")
    got = {r.ann_id: r for r in mo.predict(rows, model).collect()}
    for i, x in enumerate(xs):
        z = _forward(model, x)
        assert got[i].pred_idx == int(np.argmax(z))
        assert got[i].pred == model.classes[int(np.argmax(z))]


def test_ties_go_to_the_lowest_index(spark):
    model = mo.Model([np.zeros((3, 2))], [np.array([1.0, 1.0, 0.5])], ["a", "b", "c"])
    rows = spark.createDataFrame([(1, [0.3, 0.7])], "ann_id long, features array<double>")
    assert mo.predict(rows, model).first().pred == "a"


def test_wrong_width_is_an_error(spark, mid_dir):
    model = _stored(spark, mid_dir)
    rows = spark.createDataFrame([(1, [1.0, 2.0])], "ann_id long, features array<double>")
    with pytest.raises(Exception, match="wrong length"):
        mo.predict(rows, model).collect()


def test_predict_segments_agrees_with_numpy(spark, mid_dir):
    model = _stored(spark, mid_dir)
    table = {r.ann_id: r.features for r in modeling.segment_training_table(spark, mid_dir).collect()}
    for r in modeling.predict_segments(spark, mid_dir).collect():
        assert r.pred_idx == int(np.argmax(_forward(model, table[r.ann_id])))


def test_model_tables_round_trip(spark, mid_dir, tmp_path):
    direct = sorted(modeling.model_shape(spark, mid_dir).collect())
    reloaded = sorted(modeling.model_shape(spark, mid_dir, out_path=str(tmp_path / "m")).collect())
    assert direct == reloaded
    assert [(r.layer, r.n_units, r.n_inputs) for r in direct] == [(0, 32, 36), (1, 4, 32)]


def test_uneven_layer_widths_are_an_error(spark):
    weights = spark.createDataFrame([(0, 0, [1.0, 2.0], 0.0), (0, 1, [1.0], 0.0)],
                                    "layer int, unit int, w array<double>, bias double")
    classes = spark.createDataFrame([(0, "a"), (1, "b")], "label_idx long, label string")
    with pytest.raises(Exception, match="different widths"):
        mo.model_shape(weights, classes).collect()


def _blobs(spark, n=300, seed=0):
    """Three made-up, mostly separable classes in 6 dimensions; class 0 is the majority."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 4, (3, 6))
    labels = rng.choice(3, size=n, p=[0.5, 0.3, 0.2])
    rows = [(i, [float(v) for v in centres[c] + rng.normal(0, 1.0, 6)], int(c))
            for i, c in enumerate(labels)]
    return spark.createDataFrame(rows, "ann_id long, features array<double>, label_idx long"), labels


def test_mlp_training_laws(spark):
    rows, labels = _blobs(spark)
    cfg = mo.TrainConfig(hidden=128, epochs=10, lr=1e-3, batch_size=8, seed=7)
    first = mo.train_classifier(spark, rows, ["a", "b", "c"], cfg)
    second = mo.train_classifier(spark, rows, ["a", "b", "c"], cfg)
    p1 = sorted((r.ann_id, r.pred) for r in mo.predict(rows, first.model).collect())
    p2 = sorted((r.ann_id, r.pred) for r in mo.predict(rows, second.model).collect())
    assert p1 == p2                                   # same seed and partitioning
    assert {p for _, p in p1} <= {"a", "b", "c"}
    acc = np.mean([p == "abc"[labels[i]] for i, p in p1])
    assert acc >= np.bincount(labels).max() / len(labels) - 0.02
    assert [e["epoch"] for e in first.epochs] == list(range(1, 11))


def test_weighted_linear_loss_goes_down(spark):
    rows, labels = _blobs(spark, seed=1)
    counts = np.bincount(labels, minlength=3)
    cw = [len(labels) / (3 * c) for c in counts]
    cfg = mo.TrainConfig(hidden=None, epochs=10, lr=1e-2, batch_size=8, seed=3, class_weights=cw)
    untrained = mo.train_classifier(spark, rows, ["a", "b", "c"],
                                    mo.TrainConfig(hidden=None, epochs=0, seed=3, class_weights=cw))
    trained = mo.train_classifier(spark, rows, ["a", "b", "c"], cfg)
    before = mo.weighted_loss_table(rows, untrained.model, cw).first().loss
    after = mo.weighted_loss_table(rows, trained.model, cw).first().loss
    assert after < before


def test_stored_report_rows(spark, mid_dir):
    report = modeling.evaluate_stored_model(spark, mid_dir)
    names = [r.row_name for r in report.collect()]
    assert names[-3:] == ["accuracy", "macro avg", "weighted avg"] or \
        {"accuracy", "macro avg", "weighted avg"} <= set(names)
    total = {r.row_name: r.support for r in report.collect()}["accuracy"]
    assert total == modeling.segment_training_table(spark, mid_dir).count()


def test_detection_agreement_counts(spark):
    from reelscope.operators import detection as det
    scored = spark.createDataFrame(
        [("v", "seg_0000", "ACE"), ("v", "seg_0001", "none"), ("v", "seg_0002", "Clutch"),
         ("v", "seg_0003", "ACE"), ("w", "seg_0000", "none")],
        "media_id string, segment_id string, pred string")
    purity = spark.createDataFrame(
        [("v", "seg_0000", "ACE", 0.4), ("v", "seg_0000", "Clutch", 0.4),   # tie: ACE is main
         ("v", "seg_0002", "ACE", 0.9), ("v", "seg_0002", "Clutch", 0.2),
         ("v", "seg_0005", "ACE", 1.0)],                                    # not scored
        "media_id string, segment_id string, label string, share double")
    rows = {r.media_id: r for r in det.detection_agreement(scored, purity).collect()}
    v = rows["v"]
    assert (v.n_scored, v.n_labelled, v.n_predicted, v.n_agree, v.n_same_class) == (4, 2, 3, 2, 1)
    w = rows["w"]
    assert (w.n_scored, w.n_labelled, w.n_predicted, w.n_agree, w.n_same_class) == (1, 0, 0, 0, 0)


def test_detection_agreement_on_tables(spark, mid_dir):
    rows = modeling.detection_agreement(spark, mid_dir).collect()
    scored = modeling.inference_table(spark, mid_dir).count()
    assert sum(r.n_scored for r in rows) == scored
    assert all(r.n_agree <= min(r.n_labelled, r.n_predicted) for r in rows)


def test_saved_video_model_keeps_its_vocabulary_and_feature_order(spark, mid_dir, tmp_path):
    rows = modeling.train_linear_classifier(spark, mid_dir, model_path=str(tmp_path))
    weights, classes, order = mo.read_model_tables(spark, str(tmp_path))
    vocabulary = spark.read.parquet(f"{tmp_path}/vocabulary")
    names = [r.feature for r in order.orderBy("position").collect()]
    assert len(names) == len(weights.first().w) == len(set(names))
    assert sum(n.startswith("term_") for n in names) == vocabulary.count() > 0
    assert 0 <= rows.agg({"pred_idx": "max"}).first()[0] < classes.count()


def test_an_update_moves_all_layers_at_once():
    rng, cfg = np.random.default_rng(4), mo.TrainConfig(hidden=5, batch_size=7)
    start = mo._init_params(3, 2, cfg.hidden, rng)
    x, y = rng.standard_normal((7, 3)), rng.integers(0, 2, 7)
    flat = mo._flatten(start)
    learner = mo._Learner(np.concatenate([flat, np.zeros(2 * len(flat) + 1)]), [a.shape for a in start], cfg, 2)
    learner.learn(x, y)
    assert all(np.shares_memory(layer, learner.flat) for layer in learner.params)
    # The first step of Adam: the gradient over its own size.
    for before, after, grad in zip(start, learner.params, mo._forward_backward(start, x, y, np.ones(2))[1]):
        np.testing.assert_allclose(after, before - cfg.lr * grad / (np.abs(grad) + cfg.eps))
