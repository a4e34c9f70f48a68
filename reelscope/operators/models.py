"""Stored classifiers as tables, scoring in batches, and
data-parallel training.

A model is two small tables: ``weights(layer, unit, w, bias)`` and
``classes(label_idx, label)``, plus the feature order and, for models that read
text, its vocabulary.  Scoring multiplies whole Arrow batches by the weights.
Training runs one Spark job per epoch: every partition takes Adam steps on
its own rows starting from the current model, and the partition models are
averaged by a distributed vector sum; only the model (a bounded number of
values) reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from reelscope.functions.vectors import argmax_index, sum_vector


@dataclass
class Model:
    """Dense layers (ReLU between them) and the class of each output unit."""
    weights: list[np.ndarray]
    biases: list[np.ndarray]
    classes: list[str]
    feature_names: list[str] = field(default_factory=list)

    @property
    def n_inputs(self) -> int:
        return int(self.weights[0].shape[1])


def model_shape(weights: DataFrame, classes: DataFrame) -> DataFrame:
    """Layer sizes recovered from the weight table, checked against the classes."""
    per = (weights.dropDuplicates(["layer", "unit"]).groupBy("layer")
           .agg(F.count(F.lit(1)).alias("n_units"),
                F.min(F.size("w")).alias("_lo"), F.max(F.size("w")).alias("_hi")))
    n_classes = classes.agg(F.count(F.lit(1))).scalar()
    last = per.agg(F.max("layer")).scalar()
    checked = per.select(
        "layer", F.col("n_units").cast("bigint").alias("n_units"),
        F.when(F.col("_lo") != F.col("_hi"),
               F.raise_error(F.concat(F.lit("layer "), F.col("layer").cast("string"),
                                      F.lit(" has rows of different widths"))))
        .otherwise(F.col("_lo")).cast("bigint").alias("n_inputs"))
    return checked.withColumn("n_units", F.when(
        (F.col("layer") == last) & (F.col("n_units") != n_classes),
        F.raise_error(F.lit("output layer size does not match the class table")))
        .otherwise(F.col("n_units")))


def load_model(weights: DataFrame, classes: DataFrame) -> Model:
    """Bring a stored model to the driver; its size is that of the network, whatever the data."""
    w = weights.dropDuplicates(["layer", "unit"])
    rows = w.orderBy("layer", "unit").collect()
    layers = sorted({r["layer"] for r in rows})
    Ws, bs = [], []
    for layer in layers:
        lr = [r for r in rows if r["layer"] == layer]
        widths = {len(r["w"]) for r in lr}
        if len(widths) != 1:
            raise ValueError(f"layer {layer} has rows of different widths")
        Ws.append(np.array([r["w"] for r in lr], dtype=np.float64))
        bs.append(np.array([r["bias"] for r in lr], dtype=np.float64))
    cls = [r["label"] for r in classes.orderBy("label_idx").collect()]
    if Ws and Ws[-1].shape[0] != len(cls):
        raise ValueError("output layer size does not match the class table")
    return Model(Ws, bs, cls)


def model_tables(spark: SparkSession, model: Model) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The model as (weights, classes, feature order) tables."""
    wrows = [(layer, unit, [float(x) for x in W[unit]], float(b[unit]))
             for layer, (W, b) in enumerate(zip(model.weights, model.biases))
             for unit in range(W.shape[0])]
    weights = spark.createDataFrame(wrows, "layer int, unit int, w array<double>, bias double")
    classes = spark.createDataFrame([(i, c) for i, c in enumerate(model.classes)],
                                    "label_idx bigint, label string")
    order = spark.createDataFrame([(i, n) for i, n in enumerate(model.feature_names)],
                                  "position int, feature string")
    return weights, classes, order


def save_model(spark: SparkSession, model: Model, path: str, vocabulary: DataFrame | None = None) -> None:
    """Write weights, classes, feature order and any text vocabulary side by side under ``path``."""
    weights, classes, order = model_tables(spark, model)
    weights.write.mode("overwrite").parquet(f"{path}/weights")
    classes.write.mode("overwrite").parquet(f"{path}/classes")
    order.write.mode("overwrite").parquet(f"{path}/feature_order")
    if vocabulary is not None:
        vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")


def read_model_tables(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (spark.read.parquet(f"{path}/weights"), spark.read.parquet(f"{path}/classes"),
            spark.read.parquet(f"{path}/feature_order"))


def logits_expr(features, model: Model):
    """The model's output logits for an array<double> column: one matrix product per layer and Arrow batch."""
    weights, biases = model.weights, model.biases

    @pandas_udf("array<double>")
    def logits(rows: pd.Series) -> pd.Series:
        if rows.empty:
            return pd.Series([], dtype=object)
        h = np.stack(rows.to_numpy()).astype(np.float64)
        for i, (w, bias) in enumerate(zip(weights, biases)):
            h = (np.maximum(h, 0.0) if i else h) @ w.T + bias
        return pd.Series(list(h))

    return logits(features)


def predict(rows: DataFrame, model: Model, features_col: str = "features", prob_col: str | None = None) -> DataFrame:
    """Add ``pred_idx`` (arg-max, lowest index on ties) and ``pred`` (class label).

    ``prob_col`` names a column for the prediction's probability.  It is computed from the
    logits' distances to the largest one, so it can't overflow.
    """
    width = F.size(features_col)
    checked = F.when(width != model.n_inputs, F.raise_error(F.concat(
        F.lit(f"feature vector has the wrong length (expected {model.n_inputs}, got "),
        width.cast("string"), F.lit(")")))).otherwise(F.col(features_col))
    classes = F.array(*[F.lit(c) for c in model.classes])
    scored = rows.withColumn("_z", logits_expr(checked, model))
    if prob_col:
        scored = scored.withColumn("_top", F.array_max("_z")).withColumn(prob_col, 1 / F.aggregate(
            "_z", F.lit(0.0), lambda total, z: total + F.exp(z - F.col("_top")))).drop("_top")
    return (scored.withColumn("pred_idx", argmax_index(F.col("_z")))
            .withColumn("pred", F.element_at(classes, (F.col("pred_idx") + 1).cast("int")))
            .drop("_z"))


# ---------------------------------------------------------------- training

@dataclass
class TrainConfig:
    hidden: int | None = 128          # None: a single linear layer
    epochs: int = 10
    lr: float = 1e-3
    batch_size: int = 8
    seed: int = 0
    class_weights: list[float] | None = None   # per class index; None: plain loss
    betas: tuple[float, float] = (0.9, 0.999)
    eps: float = 1e-8


def _init_params(n_in: int, n_out: int, hidden: int | None, rng: np.random.Generator):
    dims = [n_in, hidden, n_out] if hidden else [n_in, n_out]
    params = []
    for a, b in zip(dims[:-1], dims[1:]):
        bound = 1.0 / np.sqrt(a)
        params.append(rng.uniform(-bound, bound, size=(b, a)))
        params.append(rng.uniform(-bound, bound, size=b))
    return params


def _flatten(arrs) -> np.ndarray:
    return np.concatenate([a.ravel() for a in arrs])


def _unflatten(flat: np.ndarray, like) -> list[np.ndarray]:
    out, i = [], 0
    for a in like:
        out.append(flat[i:i + a.size].reshape(a.shape))
        i += a.size
    return out


def _forward_backward(params, x, y, cw):
    """Weighted cross-entropy loss, its gradients and the logits of a batch."""
    n_layers = len(params) // 2
    acts = [x]
    h = x
    for i in range(n_layers):
        z = h @ params[2 * i].T + params[2 * i + 1]
        if i < n_layers - 1:
            h = np.maximum(z, 0.0)
            acts.append(h)
        else:
            h = z
    logits = h
    zmax = logits.max(axis=1, keepdims=True)
    ex = np.exp(logits - zmax)
    prob = ex / ex.sum(axis=1, keepdims=True)
    w = cw[y]
    wsum = w.sum()
    logp = np.log(prob[np.arange(len(y)), y] + 1e-300)
    loss = float(-(w * logp).sum() / wsum)
    d = prob.copy()
    d[np.arange(len(y)), y] -= 1.0
    d *= (w / wsum)[:, None]
    grads = [None] * len(params)
    for i in reversed(range(n_layers)):
        a = acts[i]
        grads[2 * i] = d.T @ a
        grads[2 * i + 1] = d.sum(axis=0)
        if i > 0:
            d = (d @ params[2 * i]) * (acts[i] > 0)
    return loss, grads, logits


class _Learner:
    """One model in training: its parameters and Adam state, moved on by mini-batches."""

    def __init__(self, state: np.ndarray, shapes, cfg: TrainConfig, n_classes: int):
        like = [np.zeros(s) for s in shapes]
        k = sum(a.size for a in like)
        # All layers lie in one vector, so that an update takes few passes; params are views of it.
        self.flat, self.m, self.v = (state[i * k:(i + 1) * k].copy() for i in range(3))
        self.params = _unflatten(self.flat, like)
        self.step, self.cfg = int(state[3 * k]), cfg
        self.class_weights = np.asarray(cfg.class_weights or np.ones(n_classes), dtype=np.float64)
        self.rows = self.correct = 0
        self.loss_rows = 0.0

    def learn(self, x: np.ndarray, y: np.ndarray) -> None:
        b1, b2 = self.cfg.betas
        for s in range(0, len(y), self.cfg.batch_size):
            xs, ys = x[s:s + self.cfg.batch_size], y[s:s + self.cfg.batch_size]
            loss, grads, logits = _forward_backward(self.params, xs, ys, self.class_weights)
            self.rows += len(ys)
            self.correct += int((logits.argmax(axis=1) == ys).sum())
            self.loss_rows += loss * len(ys)
            self.step += 1
            grad = _flatten(grads)
            self.m *= b1
            self.m += (1 - b1) * grad
            np.square(grad, out=grad)
            grad *= 1 - b2
            self.v *= b2
            self.v += grad
            spread = np.divide(self.v, 1 - b2 ** self.step, out=grad)
            np.sqrt(spread, out=spread)
            spread += self.cfg.eps
            move = self.m / (1 - b1 ** self.step)
            move *= self.cfg.lr
            move /= spread
            self.flat -= move

    def state(self) -> np.ndarray:
        return np.concatenate([self.flat, self.m, self.v, [float(self.step)]])


def _local_epoch(runs: list[tuple], n_classes: int, epoch: int):
    """mapInPandas body: every run's Adam steps over one partition, one Arrow batch at a time."""
    def learn(batches):
        learners = {number: (_Learner(state, shapes, cfg, n_classes), held_out)
                    for number, state, shapes, cfg, held_out in runs}
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["features"].to_numpy()).astype(np.float64)
            y, fold = pdf["label_idx"].to_numpy().astype(np.int64), pdf["fold"].to_numpy()
            first_id = int(pdf["ann_id"].iloc[0]) & 0x7FFFFFFF
            for learner, held_out in learners.values():
                order = np.random.default_rng([learner.cfg.seed, epoch, first_id]).permutation(len(y))
                order = order if held_out is None else order[fold[order] != held_out]
                learner.learn(x[order], y[order])
        done = [(number, float(one.rows), (one.state() * one.rows).tolist(), one.correct, one.loss_rows)
                for number, (one, _) in learners.items() if one.rows]
        yield pd.DataFrame(done, columns=["run", "n", "weighted_state", "correct", "loss_rows"])
    return learn


@dataclass
class TrainResult:
    model: Model
    epochs: list[dict]


ROWS_PER_TASK = 20_000  # rows that one task learns from in turn, before models are averaged


def train_side_by_side(spark: SparkSession, rows: DataFrame, classes: list[str], runs: list[tuple[TrainConfig, int | None]],
                       n_partitions: int | None = None) -> list[TrainResult]:
    """Train several models on ``rows`` (ann_id, features array<double>, label_idx, fold) in the same passes.

    Each run has its own settings and leaves out the rows of one ``fold`` (None: uses all).
    In each epoch every partition runs Adam from the runs' current states, over Arrow
    batches as they arrive, so a task's memory doesn't grow with its partition; the
    partition states are averaged, weighted by row count, with a distributed vector sum.
    Same seed and partitioning give the same models.  The per-epoch metrics (running
    accuracy and row-weighted loss, both before each update) come back with the models.
    """
    data = rows.select("ann_id", "features", "label_idx", "fold")
    if n_partitions is None:
        n_partitions = max(1, -(-data.count() // ROWS_PER_TASK))
    # In hash order, so that neighbouring rows are of all classes and videos.
    data = data.repartition(n_partitions, "ann_id").sortWithinPartitions(F.xxhash64("ann_id"), "ann_id").persist()
    first = data.select(F.size("features").alias("d")).first()
    if first is None:
        data.unpersist()
        raise ValueError("no training rows")
    states, shapes = [], []
    for cfg, _ in runs:
        params = _init_params(int(first["d"]), len(classes), cfg.hidden, np.random.default_rng(cfg.seed))
        zeros = np.zeros(2 * sum(p.size for p in params) + 1)
        states.append(np.concatenate([_flatten(params), zeros]))
        shapes.append([p.shape for p in params])
    history = [[] for _ in runs]
    for epoch in range(max(cfg.epochs for cfg, _ in runs)):
        active = [(i, states[i], shapes[i], cfg, held_out) for i, (cfg, held_out) in enumerate(runs) if epoch < cfg.epochs]
        parts = data.mapInPandas(_local_epoch(active, len(classes), epoch),
                                 "run int, n double, weighted_state array<double>, correct long, loss_rows double")
        sums = parts.groupBy("run").agg(F.sum("n").alias("n"), sum_vector(F.col("weighted_state")).alias("s"),
                                        F.sum("correct").alias("correct"), F.sum("loss_rows").alias("loss"))
        for done in sums.collect():  # one row per model
            n = done["n"]
            states[done["run"]] = np.asarray(done["s"], dtype=np.float64) / n
            history[done["run"]].append({"epoch": epoch + 1, "rows": int(n), "accuracy": done["correct"] / n,
                                         "mean_loss": done["loss"] / n})
    data.unpersist()
    results = []
    for state, shape, epochs in zip(states, shapes, history):
        final = _unflatten(state, [np.zeros(s) for s in shape])
        results.append(TrainResult(Model(final[0::2], final[1::2], list(classes)), epochs))
    return results


def train_classifier(spark: SparkSession, rows: DataFrame, classes: list[str],
                     cfg: TrainConfig, n_partitions: int | None = None) -> TrainResult:
    """Train one model on all ``rows`` (ann_id, features array<double>, label_idx); see :func:`train_side_by_side`."""
    return train_side_by_side(spark, rows.withColumn("fold", F.lit(0)), classes, [(cfg, None)], n_partitions)[0]


def epoch_table(spark: SparkSession, result: TrainResult, run: dict) -> DataFrame:
    """Per-epoch metrics with the run's parameters, as a table."""
    rows = [(h["epoch"], h["rows"], float(h["accuracy"]), float(h["mean_loss"]),
             run.get("model", ""), float(run.get("lr", 0.0)), int(run.get("batch_size", 0)),
             int(run.get("seed", 0))) for h in result.epochs]
    return spark.createDataFrame(rows, (
        "epoch int, rows bigint, accuracy double, mean_loss double, model string, lr double, "
        "batch_size int, seed bigint"))


def weighted_loss_table(rows: DataFrame, model: Model, class_weights: list[float]) -> DataFrame:
    """Class-weighted cross-entropy of a model over a table, as one row.

    Computed with expressions: sum(w[y] * -log softmax(z)[y]) / sum(w[y]).
    """
    z = logits_expr(F.col("features"), model)
    cw = F.array(*[F.lit(float(c)) for c in class_weights])
    scored = rows.withColumn("_z", z).withColumn("_m", F.array_max("_z"))
    lse = F.col("_m") + F.log(F.aggregate(F.col("_z"), F.lit(0.0),
                                          lambda acc, v: acc + F.exp(v - F.col("_m"))))
    wy = F.element_at(cw, (F.col("label_idx") + 1).cast("int"))
    zy = F.element_at(F.col("_z"), (F.col("label_idx") + 1).cast("int"))
    return scored.agg((F.sum(wy * (lse - zy)) / F.sum(wy)).alias("loss"))
