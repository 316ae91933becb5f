"""Each query that has expected-result SQL beside it returns exactly what DuckDB
computes from the same tables."""

import math
import os

import duckdb
import pytest

from raqim.plans import corpus, detectors, streams, style, words

TABLES = ["labeled_texts", "abstract_records", "stream_texts", "stream_progress", "morph_lexicon"]


def _pairs():
    for module in (corpus, detectors, streams, style, words):
        for name in sorted(vars(module)):
            if name.endswith("_SQL") and callable(getattr(module, name[:-4].lower(), None)):
                yield pytest.param(getattr(module, name[:-4].lower()), getattr(module, name), id=name[:-4].lower())


def _norm(rows):
    def one(v):
        if isinstance(v, float):
            return round(v, 9) if not math.isnan(v) else "nan"
        return v

    return sorted((tuple(one(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("query,sql", list(_pairs()))
def test_query_equals_sql(spark, data_dir, duck, query, sql):
    got = _norm(query(spark, data_dir).collect())
    expected = _norm(duck.sql(sql).fetchall())
    assert len(got) > 0
    assert got == expected
