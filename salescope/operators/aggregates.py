"""All-time aggregates of the sales feed.

Every aggregate here aggregates on the map side first, so a key that holds a
large share of the rows (the guest-checkout account, a big country) is folded to
one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions import is_finite, line_amount, map_tile, utc_date
from salescope.functions.columns import MONEY_SCALE


def country_counts(msgs: DataFrame) -> DataFrame:
    """Number of messages per non-null country, compared exactly.

    Counts events, not customers: every message counts, valid or not, and a
    producer retry (same sale, new ``seq``) counts again.  ``''`` is a key.
    ``msgs`` must hold one row per message.
    """
    return (
        msgs.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def spendable() -> Column:
    """Messages that contribute to customer spend."""
    return (
        F.col("customer_id").isNotNull()
        & F.col("quantity").isNotNull()
        & is_finite("price")
    )


def latest_non_null(value: str, order: str = "seq") -> Column:
    """The value of the highest-``order`` row where it is non-null (else null).

    ``max_by`` ignores rows whose ordering is null, so nulls never win, while
    ``''`` and blanks are values like any other.
    """
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))


def customer_spend(msgs: DataFrame, scale: int = MONEY_SCALE) -> DataFrame:
    """All-time spend and last non-null email per customer.

    ``total_spend`` is the exact decimal sum of price x quantity (negative and
    zero amounts included), returned as a double; ``email`` is ``''`` when the
    customer never gave one.  ``msgs`` must hold one row per message.
    """
    return (
        msgs.where(spendable())
        .groupBy("customer_id")
        .agg(
            F.coalesce(latest_non_null("email"), F.lit("")).alias("email"),
            F.sum(line_amount("price", "quantity", scale)).cast("double").alias("total_spend"),
        )
    )


def latest_email(msgs: DataFrame) -> DataFrame:
    """Last non-null email per customer in arrival order, or ``''``."""
    return (
        msgs.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.coalesce(latest_non_null("email"), F.lit("")).alias("email"))
    )


def document_count(docs: DataFrame) -> DataFrame:
    """Number of documents, as one row."""
    return docs.agg(F.count(F.lit(1)).alias("count"))


def distinct_customers_by_country(msgs: DataFrame, lg_nominal_entries: int = 14) -> DataFrame:
    """Estimated distinct customers per country, from a mergeable sketch.

    Each map task builds a theta sketch per country and only the sketches are
    shuffled, so the cost does not grow with the number of customers.  The
    sketch is exact while a country has fewer than ``2**lg_nominal_entries``
    customers and has a relative standard error of about
    ``1 / sqrt(2**lg_nominal_entries)`` above that.
    """
    return (
        msgs.where(F.col("country").isNotNull())
        .groupBy("country")
        # The sketch skips empty strings, so ids get a prefix.
        .agg(F.theta_sketch_agg(F.concat(F.lit("id:"), "customer_id"), lg_nominal_entries).alias("sketch"))
        .select(
            "country",
            F.round(F.theta_sketch_estimate("sketch")).cast("long").alias("customers"),
        )
    )


def email_disagreement(msgs: DataFrame) -> DataFrame:
    """Customers whose upserted-table email differs from the reward email.

    The customer table keeps the email of the latest message, null included;
    the reward branch keeps the latest non-null email, else ``''``.
    """
    per_customer = (
        msgs.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max_by(F.struct(F.col("email").alias("e")), F.col("seq"))["e"].alias("table_email"),
            F.coalesce(latest_non_null("email"), F.lit("")).alias("reward_email"),
        )
    )
    return per_customer.where(~F.col("table_email").eqNullSafe(F.col("reward_email")))


def sales_activity(msgs: DataFrame) -> DataFrame:
    """Sales and revenue per full hour (UTC) of the sale time and country.

    A null country is a key of its own; messages without a sale time are left
    out.  ``revenue`` is an exact decimal over finite prices with a quantity.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    amount = F.when(is_finite("price"), line_amount("price", "quantity"))
    return msgs.where(F.col("timestamp").isNotNull()).groupBy(hour.alias("hour"), "country").agg(
        F.count(F.lit(1)).alias("sales"), F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)").alias("revenue")
    )


def sales_map_tiles(locations: DataFrame, max_zoom: int = 12) -> DataFrame:
    """Sales per map tile at every zoom level from 0 to ``max_zoom``.

    Locations are counted once, on the deepest level.  A tile covers exactly four
    tiles of the next level, so the others are added up from those counts.
    """
    x, y = map_tile("location.lat", "location.lon", max_zoom)
    deepest = locations.groupBy(x.alias("x"), y.alias("y")).agg(F.count(F.lit(1)).alias("sales"))
    levels = deepest.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))).alias("zoom"))
    up = f"CAST(power(2, {int(max_zoom)} - zoom) AS INT)"
    return levels.groupBy("zoom", F.expr(f"CAST(x DIV {up} AS INT)").alias("x"), F.expr(f"CAST(y DIV {up} AS INT)").alias("y")).agg(
        F.sum("sales").alias("sales")
    )


def revenue_by_customer_country(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly customers, orders and revenue by the buyer's home country.

    Transactions are added up per month and customer before they meet the
    profiles, so a customer with very many orders is one row per month in the join.
    Customers without a profile count under a null country.
    """
    month = F.trunc(utc_date(F.timestamp_millis("timestamp")), "month")
    amount = F.when(is_finite("price"), line_amount("price", "quantity"))
    monthly = transactions.groupBy(month.alias("month"), "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(amount).alias("revenue")
    )
    homes = customers.select("customer_id", "country")
    return monthly.join(homes, "customer_id", "left").groupBy("month", "country").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
    )
