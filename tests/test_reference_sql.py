"""Each job with reference SQL returns the same rows as DuckDB over the same tables.

Runs on the smallest scale and on the odd copy of the tables (nulls, repeated
rows and repeated keys).
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from paysignal.plans import jobs
from paysignal.plans.reference_sql import reference_queries

TABLES = ["payments", "abuse_labels", "sentiment_lexicon", "class_weights", "model_coefs", "word_freq"]
QUERIES = reference_queries()


def _norm(v, digits=4):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: repr(tuple(_norm(v) for v in r)))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(got, expected):
    assert len(got) == len(expected)
    for g, e in zip(_sorted(got), _sorted(expected)):
        assert _close(g, e), (g, e)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, folder, duck, name):
    expected = duck.execute(QUERIES[name]).fetchall()
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df.collect(), expected)


def test_busy_pairs_order(spark, small_dir):
    rows = jobs.busy_low_value_pairs_with_reply(spark, small_dir).collect()
    keys = [(-r["num_trans_sum"], r["amount_mean"], r["sender_id"], r["receiver_id"]) for r in rows]
    assert keys == sorted(keys)
