"""Feature tables, stored-model scoring, detection, metrics and training jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.vectors import EMBEDDING_DIM
from reelscope.operators import annotations as ann
from reelscope.operators import detection as det
from reelscope.operators import features as fe
from reelscope.operators import metrics as me
from reelscope.operators import models as mo
from reelscope.operators import text as tx
from reelscope.operators import timeline as tl
from reelscope.plans.catalog import ok_annotations
from reelscope.session import materialize
from reelscope.sources.tables import Tables

VOCABULARY_SIZE = 100
SEGMENT_FEATURES = [f"mfcc_{i}" for i in range(20)] + [f"feat_{j}" for j in range(16)]


def _training_table(t: Tables) -> DataFrame:
    return fe.segment_training_table(ok_annotations(t), t.frame_vectors, t.frame_text,
                                     t.audio_chunks)


def segment_training_table(spark: SparkSession, tables_dir: str,
                           out_path: str | None = None) -> DataFrame:
    table = _training_table(Tables(spark, tables_dir))
    if out_path:
        table.write.mode("overwrite").parquet(out_path)
        return spark.read.parquet(out_path)
    return table


def wide_feature_export(spark: SparkSession, tables_dir: str,
                        out_path: str | None = None) -> DataFrame:
    wide = fe.wide_feature_export(_training_table(Tables(spark, tables_dir)))
    if out_path:
        wide.write.mode("overwrite").parquet(out_path)
        return spark.read.parquet(out_path)
    return wide


def inference_table(spark: SparkSession, tables_dir: str, seconds: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fe.inference_table(t.videos, t.frame_vectors, t.frame_text, t.audio_chunks, seconds)


def stored_model(t: Tables) -> mo.Model:
    return mo.load_model(t.model_weights, t.model_classes)


def _detections(t: Tables, seconds: int = 10, classes=det.HIGHLIGHT_CLASSES) -> DataFrame:
    scored = mo.predict(fe.inference_table(t.videos, t.frame_vectors, t.frame_text,
                                           t.audio_chunks, seconds), stored_model(t))
    return det.select_highlights(scored, classes).select(
        "media_id", "segment_id", "start_ms", "end_ms", "pred")


def detect_highlights(spark: SparkSession, tables_dir: str, summary_path: str | None = None,
                      reel_path: str | None = None, seconds: int = 10) -> DataFrame:
    """Fixed segments scored by the stored model; highlight classes kept."""
    found = _detections(Tables(spark, tables_dir), seconds)
    if summary_path or reel_path:
        found = found.persist()
        if summary_path:
            det.highlight_summary(found).write.mode("overwrite").parquet(summary_path)
        if reel_path:
            tl.highlight_reel(found).write.mode("overwrite").parquet(reel_path)
    return found


def detection_agreement(spark: SparkSession, tables_dir: str, seconds: int = 10) -> DataFrame:
    """Per video, stored-model highlights on fixed segments against the labelled ranges."""
    t = Tables(spark, tables_dir)
    scored = mo.predict(fe.inference_table(t.videos, t.frame_vectors, t.frame_text,
                                           t.audio_chunks, seconds), stored_model(t))
    purity = tl.segment_label_purity(ok_annotations(t), t.videos, t.frame_vectors, seconds)
    return det.detection_agreement(scored, purity)


def highlight_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return det.highlight_summary(_detections(Tables(spark, tables_dir)))


def highlight_reel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.highlight_reel(_detections(Tables(spark, tables_dir)))


def _stored_predictions(t: Tables) -> DataFrame:
    return mo.predict(_training_table(t), stored_model(t))


def predict_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_predictions(Tables(spark, tables_dir)).select("ann_id", "label", "pred_idx", "pred")


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return me.accuracy(_stored_predictions(Tables(spark, tables_dir)))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return me.confusion_matrix(_stored_predictions(Tables(spark, tables_dir)))


def classification_report(spark: SparkSession, tables_dir: str,
                          text_path: str | None = None) -> DataFrame:
    report = me.classification_report(me.confusion_matrix(
        _stored_predictions(Tables(spark, tables_dir))))
    if text_path:
        me.write_report_text(report, text_path)
    return report


def evaluate_stored_model(spark: SparkSession, tables_dir: str, weights_path: str | None = None,
                          classes_path: str | None = None) -> DataFrame:
    """Report of a stored model over the labelled segment table, no retraining."""
    t = Tables(spark, tables_dir)
    weights = spark.read.parquet(weights_path) if weights_path else t.model_weights
    classes = spark.read.parquet(classes_path) if classes_path else t.model_classes
    scored = mo.predict(_training_table(t), mo.load_model(weights, classes))
    return me.classification_report(me.confusion_matrix(scored))


def model_shape(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    if out_path:
        model = stored_model(t)
        model.feature_names = SEGMENT_FEATURES
        mo.save_model(spark, model, out_path)
        weights, classes, _ = mo.read_model_tables(spark, out_path)
        return mo.model_shape(weights, classes)
    return mo.model_shape(t.model_weights, t.model_classes)


# ---------------------------------------------------------------- labels and batches

def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ann.label_index(ok_annotations(Tables(spark, tables_dir)))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ann.class_weights(ok_annotations(Tables(spark, tables_dir)))


def balanced_resample(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    return fe.balanced_resample(ann.class_weights(ok_annotations(Tables(spark, tables_dir))), seed)


def assign_batches(spark: SparkSession, tables_dir: str, batch_size: int = 8) -> DataFrame:
    return fe.assign_batches(ok_annotations(Tables(spark, tables_dir)), batch_size)


def pad_batches(spark: SparkSession, tables_dir: str, batch_size: int = 8) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fe.pad_batches(ok_annotations(t), t.frame_vectors, batch_size)


def padded_mean_pool(spark: SparkSession, tables_dir: str, batch_size: int = 8) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fe.padded_mean_pool(ok_annotations(t), t.frame_vectors, batch_size)


def _video_features(t: Tables, strict: bool, vocabulary: DataFrame | None = None) -> DataFrame:
    return fe.video_feature_table(ok_annotations(t), t.annotations, t.frame_vectors, t.frame_text,
                                  t.audio_chunks, strict=strict, vocabulary=vocabulary)


def video_feature_table(spark: SparkSession, tables_dir: str, strict: bool = True) -> DataFrame:
    return _video_features(Tables(spark, tables_dir), strict)


# ---------------------------------------------------------------- training

def _fit_segment_model(spark: SparkSession, t: Tables, seed: int = 0, epochs: int = 10,
                       batch_size: int = 8):
    ok = ok_annotations(t)
    index = ann.label_index(ok)
    classes = [r["label"] for r in index.orderBy("label_idx").collect()]
    # Read for every epoch's start and again to predict: computed once.
    rows = materialize(ann.encode_labels(_training_table(t), index))
    cfg = mo.TrainConfig(hidden=128, epochs=epochs, lr=1e-3, batch_size=batch_size, seed=seed)
    result = mo.train_classifier(spark, rows, classes, cfg)
    result.model.feature_names = SEGMENT_FEATURES
    return rows, result, cfg


def train_mlp_classifier(spark: SparkSession, tables_dir: str, seed: int = 0,
                         model_path: str | None = None,
                         metrics_path: str | None = None) -> DataFrame:
    """Two-layer network on the segment table; predictions on its own rows."""
    t = Tables(spark, tables_dir)
    rows, result, cfg = _fit_segment_model(spark, t, seed)
    if model_path:
        mo.save_model(spark, result.model, model_path)
    if metrics_path:
        mo.epoch_table(spark, result, {"model": "mlp", "lr": cfg.lr, "batch_size": cfg.batch_size,
                                       "seed": seed}).write.mode("overwrite").parquet(metrics_path)
    return mo.predict(rows, result.model).select("ann_id", "label", "pred")


def _fit_video_model(spark: SparkSession, t: Tables, seed: int = 0, epochs: int = 10,
                     batch_size: int = 8, resample: bool = False):
    ok = ok_annotations(t)
    weights = ann.class_weights(ok)
    per_class = (weights.groupBy("label_idx", "label").agg(F.first("weight").alias("w"))
                 .orderBy("label_idx").collect())
    classes = [r["label"] for r in per_class]
    cw = [float(r["w"]) for r in per_class]
    vocabulary = materialize(tx.tfidf_vocabulary(t.annotations, t.frame_text, VOCABULARY_SIZE))
    rows = materialize(_video_features(t, strict=False, vocabulary=vocabulary))
    if resample:
        draws = fe.balanced_resample(weights, seed)
        rows = (draws.join(rows, "ann_id")
                .select((F.col("draw")).alias("ann_id"), "media_id", "label_idx", "features"))
    cfg = mo.TrainConfig(hidden=None, epochs=epochs, lr=1e-4, batch_size=batch_size, seed=seed,
                         class_weights=cw)
    result = mo.train_classifier(spark, rows, classes, cfg)
    # Columns: image values, mel bands, then one per term by its index in the vocabulary.
    n_terms = vocabulary.count() or VOCABULARY_SIZE
    n_mels = result.model.n_inputs - EMBEDDING_DIM - n_terms
    result.model.feature_names = [f"{name}_{i}" for name, n in
                                  (("feat", EMBEDDING_DIM), ("mel", n_mels), ("term", n_terms)) for i in range(n)]
    return rows, result, cfg, vocabulary


def train_linear_classifier(spark: SparkSession, tables_dir: str, seed: int = 0,
                            model_path: str | None = None,
                            metrics_path: str | None = None) -> DataFrame:
    """Class-weighted softmax on whole-video features; predictions per annotation."""
    t = Tables(spark, tables_dir)
    rows, result, cfg, vocabulary = _fit_video_model(spark, t, seed)
    if model_path:
        mo.save_model(spark, result.model, model_path, vocabulary)
    if metrics_path:
        mo.epoch_table(spark, result, {"model": "linear", "lr": cfg.lr,
                                       "batch_size": cfg.batch_size, "seed": seed}) \
            .write.mode("overwrite").parquet(metrics_path)
    return mo.predict(rows, result.model).select("ann_id", "label_idx", "pred_idx")


def epoch_metrics(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Per-epoch running accuracy and mean loss of both training flows."""
    t = Tables(spark, tables_dir)
    _, seg, seg_cfg = _fit_segment_model(spark, t, seed)
    _, vid, vid_cfg, _ = _fit_video_model(spark, t, seed)
    return (mo.epoch_table(spark, seg, {"model": "mlp", "lr": seg_cfg.lr,
                                        "batch_size": seg_cfg.batch_size, "seed": seed})
            .unionByName(mo.epoch_table(spark, vid, {"model": "linear", "lr": vid_cfg.lr,
                                                     "batch_size": vid_cfg.batch_size,
                                                     "seed": seed})))


def segment_training_job(spark: SparkSession, tables_dir: str, seed: int = 0,
                         out_dir: str | None = None) -> DataFrame:
    """Flow A: segment features, two-layer network, and its report on the training rows.

    With ``out_dir`` the training table, model tables (weights, label
    encoding, feature order), per-epoch metrics and report are written there.
    """
    t = Tables(spark, tables_dir)
    rows, result, cfg = _fit_segment_model(spark, t, seed)
    scored = mo.predict(rows, result.model)
    report = me.classification_report(me.confusion_matrix(scored))
    if out_dir:
        rows.write.mode("overwrite").parquet(f"{out_dir}/training_table")
        mo.save_model(spark, result.model, f"{out_dir}/model")
        mo.epoch_table(spark, result, {"model": "mlp", "lr": cfg.lr, "batch_size": cfg.batch_size,
                                       "seed": seed}).write.mode("overwrite").parquet(
            f"{out_dir}/epoch_metrics")
        me.write_report_text(report, f"{out_dir}/report")
    return report


def multimodal_training_job(spark: SparkSession, tables_dir: str, seed: int = 0,
                            resample: bool = False, out_dir: str | None = None) -> DataFrame:
    """Flow B: whole-video features, class-weighted softmax, and its report."""
    t = Tables(spark, tables_dir)
    rows, result, cfg, vocabulary = _fit_video_model(spark, t, seed, resample=resample)
    scored = mo.predict(rows, result.model).withColumn(
        "label", F.element_at(F.array(*[F.lit(c) for c in result.model.classes]),
                              (F.col("label_idx") + 1).cast("int")))
    report = me.classification_report(me.confusion_matrix(scored))
    if out_dir:
        mo.save_model(spark, result.model, f"{out_dir}/model", vocabulary)
        mo.epoch_table(spark, result, {"model": "linear", "lr": cfg.lr,
                                       "batch_size": cfg.batch_size, "seed": seed}) \
            .write.mode("overwrite").parquet(f"{out_dir}/epoch_metrics")
        me.write_report_text(report, f"{out_dir}/report")
    return report


def video_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The video feature table without the strict check: valid annotations whose
    video lacks image or audio features are left out instead of failing."""
    return _video_features(Tables(spark, tables_dir), strict=False)


# ---------------------------------------------------------------- honest tests and stored multimodal models

def _folded_rows(t: Tables, folds: int, seed: int) -> tuple[DataFrame, list[str]]:
    """Labelled segments with kept audio features, their label's index and their video's fold."""
    ok = ok_annotations(t)
    index = ann.label_index(ok)
    rows = materialize(ann.encode_labels(fe.stored_audio_features(ok, t.segment_audio, t.frame_vectors), index))
    rows = materialize(rows.join(fe.video_folds(rows, folds, seed), "media_id"))
    return rows, [r["label"] for r in index.orderBy("label_idx").collect()]


def _predict_held_out(rows: DataFrame, models: list[mo.Model]) -> DataFrame:
    """Each fold predicted by the model that has not seen it."""
    parts = [mo.predict(rows.where(F.col("fold") == fold), model) for fold, model in enumerate(models)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def heldout_evaluation(spark: SparkSession, tables_dir: str, folds: int = 5, seed: int = 0,
                       report_path: str | None = None) -> DataFrame:
    """Every labelled segment, predicted by a two-layer network that never saw its video.

    One model per fold of videos; all are trained in the same passes over the data.
    """
    rows, classes = _folded_rows(Tables(spark, tables_dir), folds, seed)
    found = rows.where("false").withColumn("pred", F.lit(None).cast("string"))
    if not rows.isEmpty():
        trained = mo.train_side_by_side(spark, rows, classes, [(mo.TrainConfig(seed=seed), fold) for fold in range(folds)])
        found = _predict_held_out(rows, [run.model for run in trained])
    if report_path:
        me.write_report_text(me.classification_report(me.confusion_matrix(found)), report_path)
    return found.select("ann_id", "media_id", "label", "fold", "pred")


def tune_classifier(spark: SparkSession, tables_dir: str, hidden: tuple[int, ...] = (64, 128, 256),
                    rates: tuple[float, ...] = (0.0001, 0.001), folds: int = 5, seed: int = 0,
                    model_path: str | None = None) -> DataFrame:
    """Compare network sizes and learning rates on videos that the models have not seen.

    The best setting (ties: the smaller one) is trained on all rows and stored at ``model_path``.
    """
    rows, classes = _folded_rows(Tables(spark, tables_dir), folds, seed)
    settings = [(h, r) for h in sorted(hidden) for r in sorted(rates)]
    configs = [mo.TrainConfig(hidden=h, lr=r, seed=seed) for h, r in settings]
    n, correct = rows.count(), [0] * len(settings)
    if n:
        trained = mo.train_side_by_side(spark, rows, classes, [(cfg, fold) for cfg in configs for fold in range(folds)])
        for i in range(len(settings)):
            found = _predict_held_out(rows, [run.model for run in trained[i * folds:(i + 1) * folds]])
            correct[i] = found.where(F.col("pred") == F.col("label")).count()
    best = correct.index(max(correct))
    if model_path and n:
        final = mo.train_classifier(spark, rows, classes, configs[best]).model
        final.feature_names = SEGMENT_FEATURES
        mo.save_model(spark, final, model_path)
    return spark.createDataFrame([(h, r, n, c, c / n if n else None, i == best) for i, ((h, r), c) in enumerate(zip(settings, correct))],
                                 "hidden int, rate double, n long, correct long, accuracy double, best boolean")


def stored_fusion_model(t: Tables) -> mo.Model:
    """The stored multimodal classifier: one linear layer."""
    weights = t.fusion_weights.select(F.lit(0).alias("layer"), F.col("label_idx").cast("int").alias("unit"), "w", "bias")
    return mo.load_model(weights, t.fusion_weights.select("label_idx", "label"))


def evaluate_multimodal_model(spark: SparkSession, tables_dir: str, predictions_path: str | None = None,
                              confusion_path: str | None = None, report_path: str | None = None) -> DataFrame:
    """Report of the stored multimodal model over the valid annotations; nothing is fitted again."""
    t = Tables(spark, tables_dir)
    ok = ok_annotations(t).select("ann_id", "media_id", "label")
    features = fe.stored_video_features(ok, t.frame_vectors, t.video_audio, t.frame_text, t.fusion_terms)
    scored = ok.join(mo.predict(features, stored_fusion_model(t)).drop("features"), "media_id")
    if predictions_path:
        scored.select("ann_id", "media_id", "label", "pred").write.mode("overwrite").parquet(predictions_path)
    grid = me.confusion_matrix(scored)
    if confusion_path:
        grid.write.mode("overwrite").parquet(confusion_path)
    report = me.classification_report(grid)
    if report_path:
        me.write_report_text(report, report_path)
    return report


def classify_new_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored multimodal model's class, and its probability, for every video without a valid annotation."""
    t = Tables(spark, tables_dir)
    new = t.videos.select("media_id").join(ok_annotations(t).select("media_id"), "media_id", "left_anti")
    features = fe.stored_video_features(new, t.frame_vectors, t.video_audio, t.frame_text, t.fusion_terms)
    return mo.predict(features, stored_fusion_model(t), prob_col="prob").select("media_id", "pred", "prob")
