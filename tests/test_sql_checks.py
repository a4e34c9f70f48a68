"""Every job that has DuckDB SQL stating its result must return the same rows.

The SQL lives beside the jobs (reelscope/plans/sql); it is written from the
job's specification, not from the Spark code, so agreement is a real check.
"""

from __future__ import annotations

import pytest

from reelscope.plans import catalog, media, modeling, similarity, streams
from reelscope.plans.sql import load_sql
from rowcompare import compare, duck_rows, spark_rows
from table_paths import table_dir

SQL = load_sql()
MODULES = [catalog, media, modeling, similarity, streams]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def test_every_sql_names_a_job():
    for name in SQL:
        assert callable(job(name))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql(spark, name, folder):
    path = table_dir(folder)
    expected = duck_rows(SQL[name], path)
    actual = spark_rows(job(name)(spark, path))
    problems = compare(actual, expected)
    assert not problems, "\n".join(problems)
