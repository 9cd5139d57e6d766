"""Every job with a DuckDB statement of its result matches it on the sf0.01 logs and on the
small copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from shoprank.plans import all_time, duckdb_sql, learning, logs, recency, windowed
from shoprank.streaming import jobs as streaming
from tests.compare import assert_same, duck

MODULES = (logs, all_time, windowed, recency, learning, streaming)
NAMES = sorted(n[:-4].lower() for n in dir(duckdb_sql) if n.endswith("_SQL"))


def job(name):
    for mod in MODULES:
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_statement(spark, sf001, con, name):
    assert_same(job(name)(spark, sf001), con, getattr(duckdb_sql, name.upper() + "_SQL"))


DIRTY = ["completed_order_lines", "rejected_order_payloads", "brand_category_lookup", "product_signals",
         "brand_signals_14_days", "category_signals_14_days", "brand_weighted_signals", "category_purchase_totals",
         "product_popularity_all_keys"]


@pytest.mark.parametrize("name", DIRTY)
def test_matches_statement_on_dirty_copy(spark, data_root, name):
    tables = os.path.join(data_root, "odd")
    if not os.path.isdir(tables):
        pytest.skip("no dirty copy of the logs")
    assert_same(job(name)(spark, tables), duck(tables), getattr(duckdb_sql, name.upper() + "_SQL"))
