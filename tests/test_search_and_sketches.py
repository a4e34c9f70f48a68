"""Similarity search against brute force, and sampled or sketched results."""

from __future__ import annotations

import hashlib
import math
from pathlib import Path

import numpy as np
import pytest

from reelscope.operators import features as fe
from reelscope.operators import similarity as sim
from reelscope.plans import catalog, media, modeling


def _brute_force(items, k):
    """Exact top k of other videos per item: cosine, ties by neighbour keys."""
    keys = [(m, s, e) for m, s, e, _ in items]
    vecs = np.array([v for *_, v in items], dtype=np.float64)
    norms = np.linalg.norm(vecs, axis=1)
    out = {}
    for i, key in enumerate(keys):
        cands = []
        for j, other in enumerate(keys):
            if other[0] == key[0]:
                continue
            nn = norms[i] * norms[j]
            s = float(vecs[i] @ vecs[j] / nn) if nn > 0 else 0.0
            cands.append((-s, other))
        cands.sort()
        out[key] = [(o, -s) for s, o in cands[:k]]
    return out


def _items(spark, n=400, videos=40, seed=5):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 1, (8, 16))
    rows = []
    for i in range(n):
        vec = centres[i % 8] + rng.normal(0, 0.6, 16)
        if i % 97 == 0:
            vec = np.zeros(16)          # a segment whose frames average to zero
        rows.append((f"m{i % videos:02d}", 1000 * i, 1000 * i + 500, [float(x) for x in vec]))
    df = spark.createDataFrame(rows, "media_id string, start_ms long, end_ms long, image_vec array<double>")
    return rows, df


def test_similar_segments_recall_and_exact_scores(spark):
    rows, df = _items(spark)
    exact = _brute_force(rows, 5)
    got = {}
    for r in sim.similar_segments(df, k=5).collect():
        got.setdefault((r.media_id, r.start_ms, r.end_ms), []).append(r)
    recalls = []
    vec = {(m, s, e): np.array(v) for m, s, e, v in rows}
    for key, truth in exact.items():
        found = got.get(key, [])
        assert len(found) <= 5
        assert sorted(r.rank for r in found) == list(range(1, len(found) + 1))
        for r in found:
            nb = (r.nb_media_id, r.nb_start_ms, r.nb_end_ms)
            assert nb[0] != key[0]
            a, b = vec[key], vec[nb]
            nn = np.linalg.norm(a) * np.linalg.norm(b)
            assert r.similarity == pytest.approx(float(a @ b / nn) if nn > 0 else 0.0, abs=1e-6)
        truth_keys = {o for o, _ in truth}
        recalls.append(len(truth_keys & {(r.nb_media_id, r.nb_start_ms, r.nb_end_ms)
                                         for r in found}) / len(truth_keys))
    assert np.mean(recalls) >= 0.9


def _clouds(kind, n, rng):
    """Vectors spread evenly, in a few tight clusters, or with half of them in one direction."""
    vecs = rng.normal(0, 1, (n, 16))
    if kind == "clustered":
        vecs = rng.normal(0, 1, (4, 16))[np.minimum(np.arange(n) % 9, 3)] + 0.01 * vecs
    if kind == "repeated":
        vecs[::2] = vecs[0] * rng.integers(1, 4, (len(vecs[::2]), 1))
    return vecs


@pytest.mark.parametrize("n", [1_000, 12_000])
@pytest.mark.parametrize("kind", ["spread", "clustered", "repeated"])
def test_similar_segments_finds_neighbours_at_any_density(spark, kind, n):
    vecs = _clouds(kind, n, np.random.default_rng(3))
    video = np.arange(n) * 7 % 50
    df = spark.createDataFrame([(f"m{v:02d}", i, i + 1, x.tolist()) for i, (v, x) in enumerate(zip(video, vecs))],
                               "media_id string, start_ms long, end_ms long, image_vec array<double>")
    got = sim.similar_segments(df, k=5, cell_size=256).toPandas()
    assert (got.groupby("start_ms").size() == 5).all() and got["start_ms"].nunique() == n
    unit = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    recall = []
    for i in range(0, n, n // 200):
        score = np.where(video == video[i], -2.0, unit @ unit[i])
        fifth = np.sort(score)[-5]
        recall.append((score[got.loc[got["start_ms"] == i, "nb_start_ms"]] >= fifth - 1e-8).mean())
    assert np.mean(recall) >= 0.9


def test_similar_segments_offers_zero_vectors_before_opposite_ones(spark):
    vec = lambda x: [float(x)] + [0.0] * 15
    rows = [("a", 0, 1, vec(1)), ("b", 0, 1, vec(-1)), ("c", 0, 1, vec(0)), ("c", 2, 3, vec(0)), ("d", 0, 1, vec(2)), ("a", 5, 6, vec(0))]
    df = spark.createDataFrame(rows, "media_id string, start_ms long, end_ms long, image_vec array<double>")
    for k in (1, 3, 5):
        got = {}
        for r in sim.similar_segments(df, k=k).orderBy("rank").collect():
            got.setdefault((r.media_id, r.start_ms, r.end_ms), []).append(
                ((r.nb_media_id, r.nb_start_ms, r.nb_end_ms), pytest.approx(r.similarity)))
        assert got == _brute_force(rows, k)


def test_similar_segments_on_tables(spark, mid_dir):
    from reelscope.plans import similarity
    rows = similarity.similar_segments(spark, mid_dir).collect()
    assert rows and all(1 <= r.rank <= 5 and r.nb_media_id != r.media_id for r in rows)


def test_frame_norm_quantiles_ranks(spark, mid_dir):
    import duckdb
    con = duckdb.connect()
    norms = con.sql(f"""
        WITH f AS (SELECT media_id, frame_idx, any_value(embedding) e
                   FROM read_parquet('{mid_dir}/frame_vectors.parquet') GROUP BY ALL),
        v AS (SELECT * FROM f WHERE len(e) = 16 AND len(list_filter(e, lambda x: x IS NOT NULL)) = 16)
        SELECT g.game, sqrt(list_sum(list_transform(e, lambda x: CAST(x AS DOUBLE) * x)))
        FROM v JOIN read_parquet('{mid_dir}/videos.parquet') g ON g.media_id = v.media_id
    """).fetchall()
    by_game = {}
    for game, value in norms:
        by_game.setdefault(game, []).append(value)
    for r in catalog.frame_norm_quantiles(spark, mid_dir).collect():
        values = np.sort(by_game[r.game])
        n = values.size
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            lo = np.searchsorted(values, got - 1e-9, side="left") + 1
            hi = np.searchsorted(values, got + 1e-9, side="right")
            target = math.ceil(q * n)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_balanced_resample_laws(spark, mid_dir):
    weights = modeling.class_weights(spark, mid_dir)
    n = weights.count()
    k = weights.select("label").distinct().count()
    draws = modeling.balanced_resample(spark, mid_dir, seed=11)
    rows = draws.collect()
    assert sorted(r.draw for r in rows) == list(range(n))
    again = sorted(tuple(r) for r in modeling.balanced_resample(spark, mid_dir, seed=11).collect())
    assert sorted(tuple(r) for r in rows) == again
    known = {r.ann_id for r in weights.collect()}
    assert {r.ann_id for r in rows} <= known
    se = math.sqrt((1 / k) * (1 - 1 / k) / n)
    shares = {}
    for r in rows:
        shares[r.label] = shares.get(r.label, 0) + 1 / n
    for share in shares.values():
        assert abs(share - 1 / k) <= 3 * se


def test_batches_cover_rows_in_order(spark, mid_dir):
    rows = sorted(modeling.assign_batches(spark, mid_dir).collect())
    assert [(r.batch_id, r.slot) for r in rows] == [(i // 8, i % 8) for i in range(len(rows))]


def test_pad_sequence_values(spark):
    from pyspark.sql import functions as F

    from reelscope.operators.features import pad_sequence
    df = spark.createDataFrame([([[1.0] * 16, [2.0] * 16], 4), ([], 2)],
                               "seq array<array<double>>, padded_len int")
    rows = df.select(pad_sequence(F.col("seq"), F.col("padded_len")).alias("p")).collect()
    assert len(rows[0].p) == 4 and list(rows[0].p[1]) == [2.0] * 16 and list(rows[0].p[3]) == [0.0] * 16
    assert [list(v) for v in rows[1].p] == [[0.0] * 16] * 2
