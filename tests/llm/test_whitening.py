"""Whitening against NumPy, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscope.llm.jobs import whitened_components
from reelscope.llm.whitening import whiten

NAN, INF = float("nan"), float("inf")


@pytest.mark.parametrize("table", ["plain", "odd"])
def test_components_equal_numpy(spark, small_dir, odd_dir, table, tmp_path):
    given = spark.read.parquet(f"{small_dir if table == 'plain' else odd_dir}/embeddings.parquet").select("vec_id", "embedding")
    # Made up for the test: copies, a null id, broken vectors.
    more = [(10**6 + i, [0.25] * 64) for i in range(50)] + [(None, [0.5] * 64), (1, None), (2, [NAN] + [0.0] * 63),
                                                             (3, [None] + [0.0] * 63), (4, [-INF] * 64), (5, [0.25] * 64)]
    given = given.union(spark.createDataFrame(more, given.schema)).withColumn("index", F.lit("clash")).withColumn("n", F.lit(0))
    given.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_components(spark, str(tmp_path)).collect()

    kept = [(r.vec_id, np.floor(np.array(r.embedding, dtype=np.float64) * 64).astype(int) + 1_000_000) for r in given.collect()
            if r.embedding is not None and all(v is not None and np.isfinite(v) for v in r.embedding)]
    fit = np.array(sorted({tuple(x) for _, x in kept}))
    n, total = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov((fit - total / n).T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    assert len(found) == 16 * len(kept)
    by_id = {}
    for r in found:
        by_id.setdefault(r.vec_id, []).append(r)
        assert r.n == n and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
    signs = np.zeros(16)
    for vec_id, x in kept:
        rows = sorted(by_id[vec_id], key=lambda r: r.component)[::len(by_id[vec_id]) // 16]
        if len(by_id[vec_id]) > 16:
            continue  # an id that repeats
        assert rows[0].deviation == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x, total))
        expected = (x - total / n) @ directions[:, :16] / np.sqrt(values[:16])
        got = np.array([r.whitened for r in rows])
        if not signs.any():
            signs = np.sign(expected * got)
        np.testing.assert_allclose(got * signs, expected, atol=1e-7)


def test_few_dimensions_and_no_rows(spark):
    schema = "vec_id long, embedding array<double>"
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0]) for i in range(9)] + [(9, [1.0])], schema)
    rows = whiten(line).collect()
    assert len(rows) == 9 and all(len(r.whitened) == 1 and r.explained == [pytest.approx(1.0)] for r in rows)
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert [r.whitened for r in same] == [[], []] and same[0].n == 1
    assert whiten(spark.createDataFrame([(1, None), (2, [])], schema)).count() == 0
