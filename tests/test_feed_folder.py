"""Loads read a feed that is stored as a folder of files, as large tables are."""

from __future__ import annotations

import pytest

from edge_rows import edge_frame
from salescope.plans import loads
from salescope.schemas import MESSAGE_COLUMNS, SALES_MESSAGE
from salescope.sources.sales import TABLE_SCHEMAS

# Query: which of its rows to look at, their columns and the values expected.
EXPECTED = {
    "autocomplete_table": ("prefix = 'iphone'", ["rank", "suggestion", "doc_count"], [(1, "Apple iPhone 15", 2), (2, "iPhone Case", 1)]),
    "batch_metrics": ("true", ["rows_read", "messages", "with_country", "with_location"], [(9, 9, 7, 6)]),
    "customer_spend_load": ("customer_id < 'c4'", ["customer_id", "total_spend"], [("c1", 5100.0), ("c2", 4999.99), ("c3", 6000.0)]),
    "location_index_load": ("true", ["seq"], [(1,), (2,), (3,), (5,), (7,), (8,)]),
    "location_rejects": ("true", ["seq"], [(4,), (6,), (9,)]),
    "sales_activity": ("country = 'Kenya'", ["sales", "revenue"], [(1, 1000.02), (1, 2000.0), (1, 3000.0)]),
    "stored_index_search": ("rank > 0", ["request_id", "seq"], [(1, 2), (1, 4)]),
    "sales_processor": ("table IN ('customers', 'rewards', 'transactions')", ["table", "rows"], [("customers", 5), ("rewards", 2), ("transactions", 7)]),
    "transaction_index_load": ("true", ["seq"], [(i,) for i in range(1, 10)]),
    "transaction_rejects": ("true", ["seq", "card_masked"], [(9, "****-****-****-1234")]),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The edge messages and one without most fields (made up for the test), in several files, beside empty tables."""
    path = str(tmp_path_factory.mktemp("tables"))
    broken = {"seq": 9, "batch_id": 1, "card_number": "1234"}
    feed = edge_frame(spark).union(spark.createDataFrame([tuple(map(broken.get, MESSAGE_COLUMNS))], SALES_MESSAGE))
    feed.repartition(3).write.parquet(f"{path}/sale_events.parquet")
    for name in TABLE_SCHEMAS.keys() - {"sale_events", "search_requests"}:
        spark.createDataFrame([], TABLE_SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    request = ["1L AS request_id", "'match' AS kind", "'laptop' AS text", "10 AS size", "timestamp'2024-01-30 12:00:00' AS now_ts"]
    spark.range(1).selectExpr(*request).write.parquet(f"{path}/search_requests.parquet")
    return path


@pytest.mark.parametrize("name", EXPECTED)
def test_feed_in_a_folder(spark, folder, name):
    chosen, columns, expected = EXPECTED[name]
    rows = getattr(loads, name)(spark, folder).where(chosen).select(*columns).collect()
    assert sorted(map(tuple, rows)) == expected
