"""Loading jobs over a folder of tables.

Each job streams ``sale_events.parquet`` from the folder through the
streaming job of the same name, writing its tables and checkpoint to a fresh
folder below the shared ``spark.checkpoint.dir``, waits until the input is
consumed, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salescope import functions as fn
from salescope.functions.columns import REWARD_BODY, REWARD_SENDER, REWARD_SUBJECT
from salescope.operators import aggregates, baskets, projections
from salescope.operators.messages import messages
from salescope.operators.rewards import COUPON, DISCOUNT, THRESHOLD
from salescope.plans import searches
from salescope.plans.reports import sales_rows, upgrade_legacy
from salescope.plans.searches import PINNED_NOW
from salescope.schemas import (
    CUSTOMER_COLUMNS,
    MESSAGE_COLUMNS,
    REWARD,
    SALES_MESSAGE,
    TRANSACTION_COLUMNS,
)
from salescope.session import run_dir
from salescope.sources import read_table, topic
from salescope.sources.avro import avro_record_schema, read_avro, write_avro
from salescope.streaming import events, jobs, sinks

FEED = "sale_events.parquet"


def _state_partitions(spark: SparkSession) -> int:
    """Shuffle and state partitions of the streaming queries: one per core."""
    return int(spark.sparkContext.defaultParallelism)


def _run(queries) -> None:
    jobs.wait(queries)


def sales_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed through validation; return the appended table of valid sales."""
    out = run_dir(spark, "sales_ingest")
    _run(
        jobs.sales_ingest(
            spark,
            folder,
            out,
            f"{out}/_checkpoint",
            FEED,
            state_partitions=_state_partitions(spark),
        )
    )
    return sinks.read_messages(spark, f"{out}/sales", SALES_MESSAGE).select(*MESSAGE_COLUMNS)


def customer_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream customer profiles into the existing customers table; return the table."""
    out = run_dir(spark, "customer_table_load")
    existing = read_table(spark, folder, "customer_rows")
    _run(
        jobs.customer_table_load(
            spark,
            folder,
            f"{out}/customers",
            f"{out}/_checkpoint",
            existing,
            FEED,
            state_partitions=_state_partitions(spark),
        )
    )
    return sinks.read_keyed_table(spark, f"{out}/customers", "customer_id").select(*CUSTOMER_COLUMNS)


def transaction_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream masked transactions into the existing transactions table; return the table."""
    out = run_dir(spark, "transaction_table_load")
    existing = read_table(spark, folder, "transaction_rows")
    _run(
        jobs.transaction_table_load(
            spark,
            folder,
            f"{out}/transactions",
            f"{out}/_checkpoint",
            existing,
            FEED,
            state_partitions=_state_partitions(spark),
        )
    )
    return sinks.read_keyed_table(spark, f"{out}/transactions", "order_id").select(*TRANSACTION_COLUMNS)


def transaction_index_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream one typed document per non-null message into the document index; return it."""
    out = run_dir(spark, "transaction_index_load")
    _run(
        jobs.transaction_index_load(
            spark,
            folder,
            out,
            f"{out}/_checkpoint",
            FEED,
            state_partitions=_state_partitions(spark),
        )
    )
    return jobs.read_transaction_documents(spark, f"{out}/documents")


def location_index_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream one geo document per located message into the location index; return it."""
    out = run_dir(spark, "location_index_load")
    _run(
        jobs.location_index_load(
            spark,
            folder,
            out,
            f"{out}/_checkpoint",
            FEED,
            state_partitions=_state_partitions(spark),
        )
    )
    return sinks.read_messages(spark, f"{out}/locations").select("seq", "customer_id", "location", "timestamp")


def country_count_load(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the running country counts from the count table over the stream; return the table."""
    out = run_dir(spark, "country_count_load")
    existing = read_table(spark, folder, "country_count_rows")
    _run(
        jobs.country_count_load(
            spark,
            folder,
            f"{out}/country_counts",
            f"{out}/_checkpoint",
            existing,
            FEED,
            state_partitions=_state_partitions(spark),
        )
    )
    return sinks.read_keyed_table(spark, f"{out}/country_counts", "country").select("country", "count")


def _reward_run(spark: SparkSession, folder: str, **settings) -> str:
    out = run_dir(spark, "reward_job")
    state = read_table(spark, folder, "spend_state")
    _run(
        jobs.reward_job(
            spark,
            folder,
            out,
            f"{out}/_checkpoint",
            state,
            file_pattern=FEED,
            state_partitions=_state_partitions(spark),
            **settings,
        )
    )
    return out


def reward_job(
    spark: SparkSession, folder: str, threshold: float = THRESHOLD, discount: float = DISCOUNT, coupon: str = COUPON, now: str | None = None
) -> DataFrame:
    """Resume spend from the saved state over the stream and return the rewards of this run."""
    moment = None if now is None else fn.utc_timestamp(now)
    return jobs.read_rewards(spark, _reward_run(spark, folder, threshold=threshold, discount=discount, coupon=coupon, now=moment))


def reward_topic(
    spark: SparkSession, folder: str, threshold: float = THRESHOLD, discount: float = DISCOUNT, coupon: str = COUPON, now: str = PINNED_NOW
) -> DataFrame:
    """Publish each reward, keyed by customer, while the stream is read; return the topic's messages.

    Spend starts from nothing.  A micro-batch that is tried again publishes the
    same messages again, which readers drop by their ``seq``.
    """
    out = run_dir(spark, "reward_topic")

    def publish(issued: DataFrame) -> None:
        events.publish(issued, "customer_id", "rewards-events", f"{out}/topic")

    _run(
        jobs.reward_job(
            spark, folder, out, f"{out}/_checkpoint", None, threshold, discount, coupon, FEED,
            state_partitions=_state_partitions(spark), now=fn.utc_timestamp(now), publish=publish,
        )
    )
    published = sinks.read_messages(spark, f"{out}/topic", events.EVENT)
    return published.select("key", F.from_json("value", REWARD).alias("reward")).select("key", "reward.*")


def sales_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into sales and revenue per hour and country; return the table."""
    out = run_dir(spark, "sales_activity")
    _run(jobs.sales_activity_load(spark, folder, f"{out}/activity", f"{out}/_checkpoint", FEED, state_partitions=_state_partitions(spark)))
    activity = sinks.read_keyed_table(spark, f"{out}/activity", ["hour", "country"])
    return activity.select("hour", "country", "sales", F.col("revenue").cast("double").alias("revenue"))


def revenue_by_customer_country(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly customers, orders and revenue by home country, from the loaded tables."""
    return aggregates.revenue_by_customer_country(transaction_table_load(spark, folder), customer_table_load(spark, folder))


def stored_index_search(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed into the document index, then answer every saved document search from it alone."""
    out = run_dir(spark, "stored_index_search")
    _run(jobs.transaction_index_load(spark, folder, out, f"{out}/_checkpoint", FEED, state_partitions=_state_partitions(spark)))
    return searches.search_index(jobs.read_search_index(spark, f"{out}/documents"), read_table(spark, folder, "search_requests"))


def topic_decode(spark: SparkSession, folder: str) -> DataFrame:
    """The raw messages of the sales topic as sale rows, each with the reason why it could not be decoded, if any."""
    return topic.decode_messages(read_table(spark, folder, "raw_sale_messages"), topic.SALES_SCHEMAS)


def autocomplete_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into the table of suggestions per typed prefix; return the table."""
    out = run_dir(spark, "autocomplete_table")
    _run(jobs.autocomplete_load(spark, folder, f"{out}/names", f"{out}/_checkpoint", FEED, state_partitions=_state_partitions(spark)))
    return jobs.suggest(spark, f"{out}/names")


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohorts of buyers over stored transactions, first-version sales, the feed and raw topic messages."""
    fields = ["customer_id", "timestamp", "price", "quantity"]
    stored = read_table(spark, folder, "transaction_rows").withColumn("timestamp", F.timestamp_millis("timestamp"))
    sales = stored.select(*fields).unionByName(read_table(spark, folder, "legacy_sale_events").select(*fields))
    sales = sales.unionByName(messages(sales_rows(spark, folder).select("seq", *fields)).select(*fields))
    return baskets.retention(sales.unionByName(topic_decode(spark, folder).select(*fields)))


def reward_outbox_job(
    spark: SparkSession, folder: str, sender: str = REWARD_SENDER, subject: str = REWARD_SUBJECT, body_template: str = REWARD_BODY
) -> DataFrame:
    """The outbox messages of the rewards of a streamed reward run."""
    out = _reward_run(spark, folder, sender=sender, subject=subject, body_template=body_template)
    return jobs.read_outbox(spark, out).select("customer_id", "sender", "recipient", "subject", "body")


def batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed and return counts per delivered batch."""
    out = run_dir(spark, "batch_metrics")
    _run(
        jobs.batch_metrics(
            spark,
            folder,
            f"{out}/metrics",
            f"{out}/_checkpoint",
            FEED,
            state_partitions=_state_partitions(spark),
        )
    )
    return jobs.read_batch_metrics(spark, f"{out}/metrics")


def sales_processor(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole topology once over the feed; rows per written table."""
    out = run_dir(spark, "sales_processor")
    _run(
        jobs.sales_processor(
            spark, folder, out, f"{out}/_checkpoint",
            customers=read_table(spark, folder, "customer_rows"),
            transactions=read_table(spark, folder, "transaction_rows"),
            country_counts=read_table(spark, folder, "country_count_rows"),
            spend_state=read_table(spark, folder, "spend_state"),
            file_pattern=FEED,
            state_partitions=_state_partitions(spark),
        )
    )
    tables = {
        "customers": sinks.read_keyed_table(spark, f"{out}/customers", "customer_id"),
        "transactions": sinks.read_keyed_table(spark, f"{out}/transactions", "order_id"),
        "transaction_rejects": sinks.read_messages(spark, f"{out}/transactions_rejects"),
        "country_counts": sinks.read_keyed_table(spark, f"{out}/country_counts", "country"),
        "rewards": jobs.read_rewards(spark, f"{out}/rewards"),
        "outbox": jobs.read_outbox(spark, f"{out}/rewards"),
        "spend_state": jobs.read_spend_state(spark, f"{out}/rewards"),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in tables.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def write_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the derived streams as keyed events and read them back.

    Customer profiles, transactions, locations and rewards are keyed by
    customer; the country-count changelog is keyed by country.
    """
    out = run_dir(spark, "write_events")
    msgs = jobs.sales_stream(spark, folder, FEED)
    counted = run_dir(spark, "country_count_load")
    none = spark.createDataFrame([], "country string, count long")
    _run(jobs.country_count_load(spark, folder, counted, f"{counted}/_checkpoint", none, FEED, state_partitions=_state_partitions(spark)))
    rewarded = _reward_run(spark, folder)

    def changes(table: str, schema: str) -> DataFrame:
        return spark.readStream.schema(schema).parquet(table)

    rewards = "seq long, customer_id string, total_spent double, email string, discount_percentage double, coupon_code string, timestamp long"
    streams = {
        "customer-events": ("customer_id", projections.customer_profiles(msgs)),
        "transactions-events": ("customer_id", projections.transactions(msgs)),
        "location-events": ("customer_id", projections.locations(msgs)),
        "customer-count-by-country": ("country", changes(counted, "country string, count long, seq long")),
        "rewards-events": ("customer_id", changes(f"{rewarded}/rewards", rewards)),
    }
    _run([events.write_events(df, key, name, f"{out}/_checkpoint/{name}", path=f"{out}/topics/{name}") for name, (key, df) in streams.items()])
    published = spark.read.parquet(*(f"{out}/topics/{name}" for name in streams))
    return published.select("topic", "key", "value", "seq").distinct()


def avro_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the messages as Avro and read them under a newer reader schema."""
    out = run_dir(spark, "avro_round_trip")
    writer = avro_record_schema(SALES_MESSAGE, "SalesMessage")
    reader = avro_record_schema(SALES_MESSAGE, "SalesMessage", extra_optional=[("channel", StringType())])
    write_avro(messages(sales_rows(spark, folder), exact=True), f"{out}/sales", writer)
    return read_avro(spark, f"{out}/sales", reader)


def legacy_upgrade(spark: SparkSession, folder: str) -> DataFrame:
    """Old-version messages resolved to the current schema and stored with
    current messages as one table in the current schema."""
    out = run_dir(spark, "legacy_upgrade")
    legacy = read_table(spark, folder, "legacy_sale_events")
    combined = upgrade_legacy(legacy).unionByName(messages(sales_rows(spark, folder), exact=True))
    combined.write.parquet(f"{out}/sales")
    return spark.read.schema(SALES_MESSAGE).parquet(f"{out}/sales")


def evolve_table(spark: SparkSession, folder: str) -> DataFrame:
    """A table created under the old schema, then appended current messages.

    The stored table keeps the old columns in their order and adds the new
    ones after them; the result lists columns in the current schema's order.
    """
    out = run_dir(spark, "evolve_table")
    table = f"{out}/sales"
    sinks.append_evolving(read_table(spark, folder, "legacy_sale_events"), table)
    widened = sinks.append_evolving(messages(sales_rows(spark, folder), exact=True), table)
    return sinks.read_with_schema(spark, table, widened).select(*MESSAGE_COLUMNS)



def customer_spend_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into a table of running spend per customer."""
    out = run_dir(spark, "customer_spend_load")
    _run(
        jobs.customer_spend_load(
            spark,
            folder,
            f"{out}/spend",
            f"{out}/_checkpoint",
            FEED,
            state_partitions=_state_partitions(spark),
        )
    )
    return sinks.read_keyed_table(spark, f"{out}/spend", "customer_id").select("customer_id", "email", "total_spend")


def location_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that give no geo document, with ``seq`` and the reason."""
    out = run_dir(spark, "location_index_load")
    _run(
        jobs.location_index_load(
            spark,
            folder,
            out,
            f"{out}/_checkpoint",
            FEED,
            state_partitions=_state_partitions(spark),
        )
    )
    return sinks.read_messages(spark, f"{out}/rejects").select("seq", "reason")


def transaction_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the transaction load rejects, with the first failing rule and the masked card."""
    out = run_dir(spark, "transaction_table_load")
    existing = read_table(spark, folder, "transaction_rows")
    _run(
        jobs.transaction_table_load(
            spark,
            folder,
            f"{out}/transactions",
            f"{out}/_checkpoint",
            existing,
            FEED,
            state_partitions=_state_partitions(spark),
        )
    )
    return sinks.read_messages(spark, f"{out}/transactions_rejects").select("seq", "reason", "card_masked")


def reward_spend_state(spark: SparkSession, folder: str) -> DataFrame:
    """The spend state the streaming reward job writes: saved state advanced by the feed."""
    return jobs.read_spend_state(spark, _reward_run(spark, folder)).select(
        "customer_id", "email", "total_spend", "rewarded"
    )
