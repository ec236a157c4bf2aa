"""Batch jobs over the sales feed: projections, aggregates, changelogs, rewards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope import functions as fn
from salescope.operators import aggregates, baskets, projections, rewards as rw, running, upserts
from salescope.operators.messages import drop_null_records as _drop_null_records
from salescope.operators.messages import messages
from salescope.operators.quality import split_rejects as _split_rejects
from salescope.schemas import CUSTOMER_COLUMNS, SALES_MESSAGE
from salescope.session import cut_lineage
from salescope.sources import read_sales, read_table


def sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the sales feed as delivered (copies included)."""
    return read_sales(spark, f"{folder.rstrip('/')}/sale_events.parquet")


def _now(now) -> Column | None:
    if now is None:
        return None
    return now if isinstance(now, Column) else fn.utc_timestamp(str(now))


def read_sales_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per message, every column as stored, declared types."""
    return messages(sales_rows(spark, folder), exact=True)


def customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The six customer profile fields of every message with a customer id, one row per message."""
    rows = sales_rows(spark, folder).where(F.col("customer_id").isNotNull())
    return projections.customer_profiles(messages(rows.select("seq", *CUSTOMER_COLUMNS)))


def masked_transactions(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Every message with the transaction's required fields as a transaction record: card masked, time in epoch milliseconds."""
    rows = sales_rows(spark, folder).where(projections.has_transaction_fields())
    cols = ["seq", "order_id", "customer_id", "product_id", "product_name", "quantity", "price", "timestamp", "card_number"]
    return projections.transactions(messages(rows.select(*cols)), _now(now))


def mask_card(spark: SparkSession, folder: str) -> DataFrame:
    """The masked card of every message."""
    msgs = messages(sales_rows(spark, folder).select("seq", "card_number"))
    return msgs.select("seq", fn.mask_card("card_number").alias("card_masked"))


def locations(spark: SparkSession, folder: str) -> DataFrame:
    """Geo point and time of every message whose coordinates are both present and in range."""
    rows = sales_rows(spark, folder).where(fn.usable_point("latitude", "longitude"))
    cols = ["seq", "customer_id", "latitude", "longitude", "timestamp"]
    return projections.locations(messages(rows.select(*cols)))


def geo_point(spark: SparkSession, folder: str) -> DataFrame:
    """The geo point of every message, null unless both coordinates are present (no range check)."""
    msgs = messages(sales_rows(spark, folder).select("seq", "latitude", "longitude"))
    return msgs.select("seq", fn.geo_point("latitude", "longitude").alias("point"))


def epoch_millis(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Sale time of every message in epoch milliseconds, ``now`` where the time is missing."""
    msgs = messages(sales_rows(spark, folder).select("seq", "timestamp"))
    return msgs.select("seq", fn.epoch_millis("timestamp", _now(now)).alias("millis"))


def line_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Price times quantity of every message with a finite price and a quantity, exact to the cent."""
    rows = sales_rows(spark, folder).where(
        fn.is_finite("price") & F.col("quantity").isNotNull()
    )
    return messages(rows.select("seq", "price", "quantity")).select(
        "seq", fn.line_amount("price", "quantity").cast("double").alias("amount")
    )


def has_recipient(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct email value and whether it is a usable recipient.

    Copies of a message carry the same email, so distinct values need no
    message de-duplication.
    """
    emails = sales_rows(spark, folder).where(F.col("email").isNotNull()).select("email").distinct()
    return emails.select("email", fn.has_recipient("email").alias("usable"))


def country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All-time number of messages per non-null country."""
    rows = sales_rows(spark, folder).where(F.col("country").isNotNull())
    return aggregates.country_counts(messages(rows.select("seq", "country")))


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """All-time spend and last non-null email per customer, as the reward branch keeps them."""
    rows = sales_rows(spark, folder).where(aggregates.spendable())
    msgs = messages(rows.select("seq", "customer_id", "price", "quantity", "email"))
    return aggregates.customer_spend(msgs).select("customer_id", "email", "total_spend")


def latest_email(spark: SparkSession, folder: str) -> DataFrame:
    """Last non-null email per customer in arrival order, or ``''``."""
    rows = sales_rows(spark, folder).where(F.col("customer_id").isNotNull())
    # The latest non-null email by seq is the same with or without copies.
    return aggregates.latest_email(rows.select("seq", "customer_id", "email"))


def reward_eligible(spark: SparkSession, folder: str, threshold: float = rw.THRESHOLD) -> DataFrame:
    """Customers whose all-time spend is at least ``threshold`` now."""
    return rw.reward_eligible(customer_spend(spark, folder), threshold)


def country_count_updates(spark: SparkSession, folder: str, span: int = running.DEFAULT_SPAN) -> DataFrame:
    """The changelog of country counts: the new running count at every message with a country."""
    rows = sales_rows(spark, folder).where(F.col("country").isNotNull())
    return running.country_count_updates(messages(rows.select("seq", "country")), span)


def _spend_messages(spark: SparkSession, folder: str) -> DataFrame:
    rows = sales_rows(spark, folder).where(aggregates.spendable())
    return messages(rows.select("seq", "customer_id", "price", "quantity", "email"))


def customer_spend_updates(spark: SparkSession, folder: str, span: int = running.DEFAULT_SPAN) -> DataFrame:
    """Running spend and kept email of a customer after each of its messages."""
    return running.customer_spend_updates(_spend_messages(spark, folder), span).select(
        "seq", "customer_id", "total_spend", "email"
    )


def rewards(
    spark: SparkSession,
    folder: str,
    threshold: float = rw.THRESHOLD,
    discount: float = rw.DISCOUNT,
    coupon: str = rw.COUPON,
    now=None,
    span: int = running.DEFAULT_SPAN,
) -> DataFrame:
    """One reward per customer, ever, at the first message where its running spend reaches ``threshold``."""
    updates = running.customer_spend_updates(_spend_messages(spark, folder), span)
    return rw.rewards(updates, threshold, discount, coupon, _now(now))


def resumed_rewards(
    spark: SparkSession,
    folder: str,
    threshold: float = rw.THRESHOLD,
    discount: float = rw.DISCOUNT,
    coupon: str = rw.COUPON,
    now=None,
    span: int = running.DEFAULT_SPAN,
) -> DataFrame:
    """Batch form of the reward job: rewards of a run resumed from saved state.

    Spend starts from the saved totals and emails; customers already
    rewarded get nothing, whatever their total.
    """
    state = read_table(spark, folder, "spend_state")
    updates = running.customer_spend_updates(_spend_messages(spark, folder), span, initial=state)
    return rw.rewards(
        updates, threshold, discount, coupon, _now(now),
        already_rewarded=state.where(F.col("rewarded")).select("customer_id"),
    )


def repeat_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Whether coupons bring customers back: orders and spend of each rewarded customer after the reward.

    The messages are read once and stored, since both the rewards and the later
    orders come from them.
    """
    rows = sales_rows(spark, folder).where(aggregates.spendable())
    msgs = cut_lineage(messages(rows.select("seq", "customer_id", "order_id", "price", "quantity", "email")))
    updates = running.customer_spend_updates(msgs.drop("order_id"), stored=True)
    return rw.repeat_purchases(rw.rewards(updates), msgs)


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products that share orders more often than chance, to choose what a coupon should offer next."""
    lines = sales_rows(spark, folder).where("order_id IS NOT NULL AND product_id IS NOT NULL")
    return baskets.bought_together(cut_lineage(lines.select("order_id", "product_id").distinct()))


def sales_map_tiles(spark: SparkSession, folder: str, max_zoom: int = 12) -> DataFrame:
    """Sales per map tile at every zoom level, for the live sales map."""
    return aggregates.sales_map_tiles(locations(spark, folder), max_zoom)


def reward_outbox(spark: SparkSession, folder: str, now=None, **message) -> DataFrame:
    """Outgoing reward mails for all rewards of the feed, skipping unusable recipients."""
    return rw.reward_outbox(rewards(spark, folder, now=now), **message).drop("seq")


def customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Latest profile per customer from the feed alone; the whole row is replaced, nulls included.

    Copies of a message share its ``seq`` and values, so picking the
    highest ``seq`` needs no de-duplication first (one shuffle, not two).
    """
    rows = sales_rows(spark, folder).where(F.col("customer_id").isNotNull())
    profiles = projections.customer_profiles(rows.select("seq", *CUSTOMER_COLUMNS))
    return upserts.latest_per_key(profiles, "customer_id").drop("seq")


def transaction_upsert(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Latest masked transaction per order id; lines of one order collapse into the last.

    Picking the highest ``seq`` needs no de-duplication of copies first.
    """
    rows = sales_rows(spark, folder).where(projections.has_transaction_fields())
    cols = ["seq", "order_id", "customer_id", "product_id", "product_name", "quantity", "price", "timestamp", "card_number"]
    latest = upserts.latest_per_key(projections.transactions(rows.select(*cols), _now(now)), "order_id")
    return latest.select(
        "order_id", "seq", "customer_id", "product_id", "product_name",
        "quantity", "price", "timestamp", "card_masked",
    )


def country_count_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the country-count changelog to a table keyed by country.

    Each update replaces the count; the update with the highest ``seq`` wins,
    so replaying the changelog any number of times changes nothing.
    """
    updates = country_count_updates(spark, folder)
    return upserts.latest_per_key(updates, "country").select("country", "count")


def split_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every message that breaks the sale schema or has an unusable price, with its first failing rule."""
    _, rejects = _split_rejects(sales_rows(spark, folder))
    return messages(rejects)


def valid_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every message that passes validation, unchanged."""
    valid, _ = _split_rejects(sales_rows(spark, folder))
    return messages(valid)


def drop_null_records(spark: SparkSession, folder: str) -> DataFrame:
    """``seq`` of every message that carries at least one payload field."""
    return _drop_null_records(sales_rows(spark, folder))


def email_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose customer-table email (nulls overwrite) differs from their reward email."""
    rows = sales_rows(spark, folder).where(F.col("customer_id").isNotNull())
    # Both emails are picked by seq, which copies share: no de-duplication needed.
    return aggregates.email_disagreement(rows.select("seq", "customer_id", "email"))


def distinct_customers_by_country_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per country.

    Copies of a message share their customer, so the sketch needs no
    message de-duplication.  The sketch skips null customer ids, so a
    country whose messages name no customer still appears, with 0.
    """
    rows = sales_rows(spark, folder).where(F.col("country").isNotNull())
    return aggregates.distinct_customers_by_country(rows.select("country", "customer_id"))


def top_customers_by_spend(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """The ``size`` customers with the highest all-time spend, ranked, with their latest email."""
    best = customer_spend(spark, folder).orderBy(F.desc("total_spend"), F.asc("customer_id")).limit(size)
    w = Window.orderBy(F.desc("total_spend"), F.asc("customer_id"))
    return best.select(
        F.row_number().over(w).cast("long").alias("rank"), "customer_id", "total_spend", "email"
    )


def spend_state_update(
    spark: SparkSession, folder: str, threshold: float = rw.THRESHOLD, span: int = running.DEFAULT_SPAN
) -> DataFrame:
    """Saved reward state advanced over the whole feed.

    The running spend (resumed from the saved totals and emails) gives, per
    customer, the final total and kept email (its last update) and the peak
    total (its highest update), which decides the rewarded flag.
    """
    state = read_table(spark, folder, "spend_state")
    updates = running.customer_spend_updates(_spend_messages(spark, folder), span, initial=state)
    finals = updates.groupBy("customer_id").agg(
        F.max_by("total_spend", "seq").alias("total_spend"),
        F.max_by("email", "seq").alias("email"),
        F.max("total_spend").alias("peak"),
    )
    return rw.spend_state_update(state, finals, threshold)


def upgrade_legacy(legacy: DataFrame) -> DataFrame:
    """Resolve first-version rows to the current schema; new fields read null."""
    have = set(legacy.columns)
    return legacy.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in SALES_MESSAGE.fields
        ]
    )
