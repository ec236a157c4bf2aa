"""The eight edge messages give the documented results."""

from __future__ import annotations

from pyspark.sql import functions as F

import pytest

from edge_rows import EDGE_NOW, write_edge_folder
from salescope.plans import reports, searches


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_edge_folder(spark, str(tmp_path_factory.mktemp("edge")))


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def seqs(df):
    return sorted(r["seq"] for r in df.collect())


def test_card_mask(spark, edge):
    got = as_dict(reports.mask_card(spark, edge), "seq", "card_masked")
    assert got == {
        1: "****-****-****-1111", 2: "****-****-****-1234", 3: "****", 4: "****", 5: "****",
        6: "****-****-****-2-34", 7: "****-****-****-2-34", 8: "****-****-****-2222",
    }


def test_country_counts(spark, edge):
    assert as_dict(reports.country_counts(spark, edge), "country", "count") == {
        "Kenya": 3, "Uganda": 2, "kenya": 1, "": 1,
    }


def test_customer_spend_and_email(spark, edge):
    rows = {r["customer_id"]: (round(r["total_spend"], 2), r["email"]) for r in reports.customer_spend(spark, edge).collect()}
    assert rows == {
        "c1": (5100.00, "a@example.com"),
        "c2": (4999.99, "b@example.com"),
        "c3": (6000.00, ""),
        "c4": (1100.01, ""),
        "c5": (500.00, "e@example.com"),
    }


def test_rewards_once_at_first_crossing(spark, edge):
    got = {r["customer_id"]: (r["seq"], r["total_spent"], r["email"], r["coupon_code"], r["discount_percentage"])
           for r in reports.rewards(spark, edge, now=EDGE_NOW).collect()}
    assert got == {
        "c1": (2, 5000.00, "a@example.com", "CONGRATS10", 10.0),
        "c3": (5, 6000.00, "", "CONGRATS10", 10.0),
    }


def test_reward_outbox_skips_blank_recipient(spark, edge):
    rows = reports.reward_outbox(spark, edge, now=EDGE_NOW).collect()
    assert [r["customer_id"] for r in rows] == ["c1"]
    assert rows[0]["recipient"] == "a@example.com"
    assert "10%" in rows[0]["body"] and "CONGRATS10" in rows[0]["body"]


def test_customer_upsert_nulls_overwrite(spark, edge):
    rows = {r["customer_id"]: r for r in reports.customer_upsert(spark, edge).collect()}
    assert set(rows) == {"c1", "c2", "c3", "c4", "c5"}
    assert rows["c1"]["country"] == "Uganda"
    assert rows["c1"]["email"] is None and rows["c1"]["city"] is None
    assert rows["c4"]["email"] == "" and rows["c4"]["city"] == "Kisumu"


def test_transaction_upsert_arrival_order_wins(spark, edge):
    got = as_dict(reports.transaction_upsert(spark, edge), "order_id", "seq")
    assert sorted(got.values()) == [1, 2, 3, 4, 5, 7, 8]


def test_locations(spark, edge):
    assert seqs(reports.locations(spark, edge)) == [1, 2, 3, 5, 7, 8]


def test_match_and_relevance(spark, edge):
    assert seqs(searches.match_text(spark, edge, text="iphone")) == [1, 3, 8]
    ranked = searches.relevance_rank(spark, edge, text="iphone").orderBy("rank").collect()
    assert [r["seq"] for r in ranked] == [3, 1, 8]
    assert [round(r["score"], 4) for r in ranked] == [0.9677, 0.8083, 0.8083]
    assert [r["rank"] for r in ranked] == [1, 2, 3]


def test_term_bool_range(spark, edge):
    assert seqs(searches.term_match(spark, edge, value="Kenya")) == [1, 2, 7]
    assert seqs(searches.bool_query(spark, edge, text="iphone", country="Kenya")) == [1]
    assert seqs(searches.numeric_range(spark, edge, gte=100, lte=500)) == [1, 3, 8]


def test_time_range_rounds_to_midnight(spark, edge):
    assert seqs(searches.time_range(spark, edge, days=7, now=EDGE_NOW)) == [2, 3, 4, 5, 6, 7]


def test_geo_distance(spark, edge):
    got = {r["seq"]: round(r["distance_km"], 3) for r in searches.geo_distance(spark, edge).collect()}
    assert got == {1: 0.0, 2: 9.606}
    far = {r["seq"]: round(r["distance_km"], 3) for r in searches.distance_km(spark, edge).collect()}
    assert far[3] == 10.718


def test_phrase_prefix(spark, edge):
    assert seqs(searches.phrase_prefix(spark, edge, text="iph")) == [1, 3, 8]
    assert seqs(searches.phrase_prefix(spark, edge, text="apple iph")) == [1, 8]
    assert seqs(searches.phrase_prefix(spark, edge, text="  ")) == []


def test_price_sum_per_product(spark, edge):
    rows = [(r["key"], r["doc_count"], round(r["total_revenue"], 2)) for r in searches.terms_sum(spark, edge).collect()]
    assert rows == [
        ("Apple iPhone 15", 2, 1000.00),
        ("Epiphone Guitar", 2, 600.00),
        ("Laptop Pro", 2, 6499.99),
        ("Television", 1, 6000.00),
        ("iPhone Case", 1, 100.00),
    ]


def test_split_rejects_law(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rejects = reports.split_rejects(spark, folder).select("seq")
    valid = reports.valid_sales(spark, folder).select("seq")
    every = reports.read_sales_messages(spark, folder).select("seq")
    assert rejects.count() + valid.count() == every.count()
    assert rejects.union(valid).distinct().count() == every.count()


def test_small_values_that_were_once_wrong(spark):
    from salescope import functions as fn
    from salescope.operators.aggregates import distinct_customers_by_country

    one = spark.range(1)
    shown = [fn.utc_timestamp(t) for t in ("2024-03-30 12:00:00+03:00", "2024-03-30", "2024-03-30 09:00:00")]
    assert [r for r in one.select(*(F.unix_seconds(c) for c in shown)).first()] == [1711789200, 1711756800, 1711789200]
    assert one.select(fn.line_amount(F.lit(1e17), F.lit(3)).cast("double")).first()[0] == 3e17
    buyers = spark.createDataFrame([("", "Kenya"), ("a", "Kenya")], "customer_id string, country string")
    assert distinct_customers_by_country(buyers).first()["customers"] == 2


def test_missing_sale_time_reads_as_now(spark, scratch):
    """A message without a time gets the given moment; one with a time keeps it, before 1970 too."""
    from salescope.functions import epoch_millis, utc_timestamp

    rows = spark.createDataFrame([(1, "2024-01-01 00:00:00.123"), (2, None), (3, "1969-12-31 23:59:59")], "seq long, t string")
    got = rows.select("seq", epoch_millis(F.to_timestamp("t"), utc_timestamp("2024-03-30 12:00:00")).alias("ms")).collect()
    assert {r["seq"]: r["ms"] for r in got} == {1: 1704067200123, 2: 1711800000000, 3: -1000}


def test_huge_prices_add_up(spark):
    from salescope.operators import search

    docs = spark.createDataFrame([("a", 1e17), ("a", 0.5), ("a", float("inf")), ("b", None)], "name string, price double")
    got = search.terms_sum(docs, "name", search.price_metric()).collect()
    assert {r["key"]: (r["doc_count"], r["total_revenue"]) for r in got} == {"a": (3, 1e17), "b": (1, 0.0)}
