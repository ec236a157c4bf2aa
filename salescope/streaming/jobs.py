"""Streaming jobs of the sales topology.

Every job reads the sales feed as a stream under the declared schema and
writes through a checkpointed query, so it resumes after a stop without loss or
repeats.  Jobs return the started queries; a caller waits on them
(``availableNow`` triggers end once the input present at start is consumed).

Messages may arrive in any order and more than once.  None is dropped for being
late.  Tables of messages and tables that keep the latest message of a key hold
copies harmlessly and are read without them.  Jobs that add up messages drop
copies and keep their totals in Spark's state store, so a micro-batch touches only
its own keys.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salescope import functions as fn
from salescope.operators import autocomplete, projections
from salescope.operators.aggregates import customer_spend, sales_activity
from salescope.operators.quality import point_reject_reason, reject_reason
from salescope.operators.rewards import COUPON, DISCOUNT, THRESHOLD, reward_outbox, reward_rows
from salescope.operators.upserts import evolve_table, latest_per_key
from salescope.schemas import REWARD_COLUMNS
from salescope.sources import read_sales
from salescope.streaming import ordered_spend, sinks
from salescope.streaming.ordered_spend import REORDER

AVAILABLE_NOW = {"availableNow": True}


def observe_stream(df: DataFrame, name: str, **counts: Column) -> DataFrame:
    """Attach per-micro-batch counts, reported in the query progress.

    Replaces printing passing records: only counts are logged, never raw
    rows (which carry card numbers).
    """
    metrics = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(cond).alias(label) for label, cond in counts.items()
    ]
    return df.observe(name, *metrics)


def sales_stream(
    spark: SparkSession, source: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The sales feed as a stream; a message delivered again appears again."""
    return read_sales(spark, source, True, file_pattern, max_files_per_trigger)


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def partitions_at_start(spark: SparkSession, n: int | None):
    """Start queries with ``n`` shuffle (and state) partitions and state kept on disk.

    A streaming query copies the session settings when it starts and keeps
    its state partitioning in the checkpoint for good, so the number is
    chosen here, at the first start, and the session is left as it was.
    """
    wanted = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB}
    if n is not None:
        wanted["spark.sql.shuffle.partitions"] = str(int(n))
    before = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict, partitions: int | None = None) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    with partitions_at_start(df.sparkSession, partitions):
        return writer.start()


def _batch_sink(
    df: DataFrame, fn_batch, checkpoint: str, trigger: dict, mode: str = "append", partitions: int | None = None
) -> StreamingQuery:
    writer = (
        df.writeStream.foreachBatch(fn_batch)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    with partitions_at_start(df.sparkSession, partitions):
        return writer.start()


def wait(queries: list[StreamingQuery]) -> None:
    """Wait for every query; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()


# ---------------------------------------------------------------------------
# Ingest and documents


def sales_ingest(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    file_pattern: str | None = None, trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Valid sale rows to ``<target>/sales``; rejects to ``<target>/rejects``.

    A valid row has every required field and a finite price and is kept
    unchanged; a reject keeps ``seq``, the first failing rule and the masked
    card only.
    """
    msgs = sales_stream(spark, source, file_pattern, max_files_per_trigger).withColumn("_reason", reject_reason())
    valid = observe_stream(msgs.where(F.col("_reason").isNull()).drop("_reason"), "valid_sales")
    rejects = observe_stream(
        msgs.where(F.col("_reason").isNotNull()).select(
            "seq", F.col("_reason").alias("reason"), fn.mask_card("card_number").alias("card_masked")
        ),
        "sales_rejects",
    )
    return [
        _file_sink(valid, f"{target}/sales", f"{checkpoint}/sales", trigger, partitions=state_partitions),
        _file_sink(
            rejects,
            f"{target}/rejects",
            f"{checkpoint}/rejects",
            trigger,
            partitions=state_partitions,
        ),
    ]


def sales_table_load(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    file_pattern: str | None = None, trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Append the messages of the feed, unchanged, to ``<target>/messages``.

    The streaming form of reading the feed: whatever the split into
    micro-batches, ``sinks.read_messages`` gives one row per message.
    """
    msgs = observe_stream(sales_stream(spark, source, file_pattern, max_files_per_trigger), "messages")
    return [_file_sink(msgs, f"{target}/messages", f"{checkpoint}/messages", trigger, partitions=state_partitions)]


def transaction_index_load(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    file_pattern: str | None = None, trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Append one flattened transaction document per non-null message.

    Document id is ``seq``; repeated order ids and producer retries all
    survive.  Nested fields are lifted to ``parent.child`` columns.  The search
    tokens of the product name and their number are stored with the document, so
    that searches tokenize nothing again.

    Documents are partitioned by sale day: time-range searches read only the days
    they cover.  Rows are brought together by day before writing; Spark splits
    big days and joins small ones to files of its advisory partition size.
    """
    msgs = sales_stream(spark, source, file_pattern, max_files_per_trigger).where(~fn.is_tombstone())
    typed = projections.apply_mapping(projections.transaction_documents(msgs, ["category"]), projections.TRANSACTION_MAPPING)
    docs = projections.flatten_structs(typed.select("seq", *projections.TRANSACTION_MAPPING, "category"))
    docs = observe_stream(docs, "transaction_documents", located=F.col("`location.lat`").isNotNull())
    docs = docs.withColumn("name_tokens", fn.tokens("product_name"))
    docs = docs.withColumns({"n_name_tokens": F.size("name_tokens"), "day": fn.utc_date("timestamp")})

    def apply(batch: DataFrame, epoch_id: int) -> None:
        batch.hint("rebalance", F.col("day")).write.mode("append").partitionBy("day").parquet(f"{target}/documents")

    return [_batch_sink(docs, apply, f"{checkpoint}/documents", trigger, partitions=state_partitions)]


def read_search_index(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents as searches use them; one loaded twice appears twice."""
    docs = spark.read.parquet(path)
    places = {"location.lat": "latitude", "location.lon": "longitude"}
    return docs.withColumnsRenamed(places)


def read_transaction_documents(spark: SparkSession, path: str, keep_day: bool = False) -> DataFrame:
    """The transaction document table with ``location`` nested again.

    ``keep_day`` keeps the ``day`` partition column, for searches that
    should read only the days they cover (see ``search.time_range``).
    """
    docs = spark.read.parquet(path).dropDuplicates(["seq", "day"])
    loc = F.when(
        F.col("`location.lat`").isNotNull(),
        F.struct(F.col("`location.lat`").alias("lat"), F.col("`location.lon`").alias("lon")),
    )
    plain = ["seq", *(c for c in projections.TRANSACTION_MAPPING if c != "location")]
    return docs.select(*[F.col(f"`{c}`") for c in plain], loc.alias("location"), *(["day"] if keep_day else []))


def location_index_load(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    file_pattern: str | None = None, trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Geo documents to ``<target>/locations``; the rest to ``<target>/rejects``."""
    msgs = sales_stream(spark, source, file_pattern, max_files_per_trigger).withColumn("_reason", point_reject_reason())
    docs = projections.locations(msgs.where(F.col("_reason").isNull()))
    rejects = msgs.where(F.col("_reason").isNotNull()).select("seq", F.col("_reason").alias("reason"))
    return [
        _file_sink(
            observe_stream(docs, "location_documents"),
            f"{target}/locations",
            f"{checkpoint}/locations",
            trigger,
            partitions=state_partitions,
        ),
        _file_sink(
            observe_stream(rejects, "location_rejects"),
            f"{target}/rejects",
            f"{checkpoint}/rejects",
            trigger,
            partitions=state_partitions,
        ),
    ]


# ---------------------------------------------------------------------------
# Keyed tables


def _upsert_latest(
    existing: DataFrame, rows: DataFrame, key: str, table: str, checkpoint: str, trigger: dict, partitions: int | None
) -> StreamingQuery:
    """Keep the latest row of each key in ``table``; ``existing`` rows come before all others."""
    opening = sinks.opening_stream(existing.withColumn("seq", F.lit(sinks.OPENING)), f"{checkpoint}/opening")

    def apply(batch: DataFrame, epoch_id: int) -> None:
        sinks.append_changes(latest_per_key(batch, key), table, epoch_id)

    return _batch_sink(evolve_table(opening, rows), apply, f"{checkpoint}/query", trigger, partitions=partitions)


def customer_table_load(
    spark: SparkSession, source: str, table: str, checkpoint: str, existing: DataFrame,
    file_pattern: str | None = None, trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Upsert customer profiles into the customers table at ``table``.

    ``existing`` is the table before loading.  Per micro-batch the latest
    profile of each customer is stored; the highest ``seq`` wins on read.
    """
    profiles = projections.customer_profiles(sales_stream(spark, source, file_pattern, max_files_per_trigger))
    return [_upsert_latest(existing, profiles, "customer_id", table, checkpoint, trigger, state_partitions)]


def transaction_table_load(
    spark: SparkSession, source: str, table: str, checkpoint: str, existing: DataFrame,
    file_pattern: str | None = None, trigger: dict = AVAILABLE_NOW, now: Column | None = None,
    max_files_per_trigger: int | None = None, state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Upsert masked transactions keyed by order id; rejects to ``<table>_rejects``.

    Lines of one order collapse into the highest-``seq`` line.  No output
    column holds a raw card number.
    """
    msgs = sales_stream(spark, source, file_pattern, max_files_per_trigger)
    reason = reject_reason(projections.TRANSACTION_REQUIRED, finite_price=False)
    rejects = msgs.where(~projections.has_transaction_fields()).select(
        "seq", reason.alias("reason"), fn.mask_card("card_number").alias("card_masked")
    )
    return [
        _upsert_latest(existing, projections.transactions(msgs, now), "order_id", table, f"{checkpoint}/transactions", trigger, state_partitions),
        _file_sink(rejects, f"{table}_rejects", f"{checkpoint}/rejects", trigger, partitions=state_partitions),
    ]


# ---------------------------------------------------------------------------
# Running totals


def _once(spark: SparkSession, source: str, file_pattern: str | None, max_files_per_trigger: int | None, *columns: str) -> DataFrame:
    """Some columns of the feed as a stream, every message once, however late a copy of it comes."""
    return sales_stream(spark, source, file_pattern, max_files_per_trigger).select("seq", *columns).dropDuplicates(["seq"])


def _store_totals(totals: DataFrame, table: str, checkpoint: str, trigger: dict, partitions: int | None) -> StreamingQuery:
    """Store the totals that a micro-batch changed; they replace those of earlier ones."""

    def apply(batch: DataFrame, epoch_id: int) -> None:
        sinks.append_changes(batch.withColumn("seq", F.lit(epoch_id).cast("long")), table, epoch_id)

    return _batch_sink(totals, apply, checkpoint, trigger, "update", partitions)


def country_count_load(
    spark: SparkSession, source: str, table: str, checkpoint: str, existing: DataFrame,
    file_pattern: str | None = None, trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Resume running counts per country from ``existing`` and upsert them into ``table``."""
    opening = sinks.opening_stream(existing.select("country", F.col("count").cast("long").alias("n")), f"{checkpoint}/opening")
    rows = _once(spark, source, file_pattern, max_files_per_trigger, "country").select("country", F.lit(1).cast("long").alias("n"))
    counts = rows.union(opening).where(F.col("country").isNotNull()).groupBy("country").agg(F.sum("n").alias("count"))
    return [_store_totals(counts, table, f"{checkpoint}/query", trigger, state_partitions)]


def sales_activity_load(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    file_pattern: str | None = None, trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Upsert sales and revenue per hour and country into a keyed table.

    The sale time decides the hour, so a message that arrives late corrects the
    stored row of its own hour, however long ago that was.
    """
    rows = _once(spark, source, file_pattern, max_files_per_trigger, "timestamp", "country", "price", "quantity")
    return [_store_totals(sales_activity(rows), table, checkpoint, trigger, state_partitions)]


def customer_spend_load(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    file_pattern: str | None = None, trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Upsert the running spend per customer, with the latest non-null email, into a keyed table."""
    rows = _once(spark, source, file_pattern, max_files_per_trigger, "customer_id", "price", "quantity", "email")
    return [_store_totals(customer_spend(rows), table, checkpoint, trigger, state_partitions)]


def autocomplete_load(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    file_pattern: str | None = None, trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Keep the best product names per typed prefix in ``table`` as sales arrive.

    A micro-batch adds the best of the names that it sold, with their new
    counts, and never reads the table (see ``operators.autocomplete``).
    """
    names = _once(spark, source, file_pattern, max_files_per_trigger, "product_name").where("product_name IS NOT NULL")
    counts = names.groupBy("product_name").agg(F.count("*").alias("doc_count"))

    def apply(batch: DataFrame, epoch_id: int) -> None:
        sinks.append_changes(autocomplete.suggestions(batch).drop("rank"), table, epoch_id)

    return [_batch_sink(counts, apply, checkpoint, trigger, "update", state_partitions)]


def suggest(spark: SparkSession, table: str, typed: str | None = None) -> DataFrame:
    """Names to suggest for the beginning of a word, or for every one, from the stored table alone."""
    stored = spark.read.parquet(table)
    if typed is not None:
        stored = stored.where(F.col("prefix") == F.lower(F.lit(typed)))
    return autocomplete.latest_suggestions(stored).select("prefix", "rank", "suggestion", "doc_count")


# ---------------------------------------------------------------------------
# Rewards


def reward_job(
    spark: SparkSession, source: str, target: str, checkpoint: str, state: DataFrame | None = None,
    threshold: float = THRESHOLD, discount: float = DISCOUNT, coupon: str = COUPON,
    file_pattern: str | None = None, trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None,
    state_partitions: int | None = None, now: Column | None = None, publish: Callable[[DataFrame], None] | None = None,
    reorder: int = REORDER, **message: str,
) -> list[StreamingQuery]:
    """Resume customer spend and issue one coupon per customer, ever.

    Writes three keyed tables below ``target``: ``spend_state`` (customer,
    email, total, rewarded), ``rewards`` and ``outbox`` (one message per
    reward with a usable recipient; nothing is sent).  ``state`` is the
    saved reward state to resume from.  Rewards carry the time ``now``, by
    default that of their micro-batch, which a retry keeps.  ``publish`` gets the
    rewards of every micro-batch as they are issued; a retried one gives the same.

    Spend is added up in ``seq`` order: messages wait until the log is
    ``reorder`` positions past them, so how they are cut into micro-batches, and
    delays up to there, change nothing (see ``ordered_spend``).  With
    ``availableNow`` the log counts as complete at the end, which settles those
    still waiting; if files are limited per trigger, the job reads them all before
    it returns the query that does so.  If they are not, the first start reads the
    whole log at once, and none of its messages waits.
    """
    opening = None if state is None else sinks.opening_stream(state.select("customer_id", "email", "total_spend", "rewarded"), f"{checkpoint}/opening")
    closing = f"{checkpoint}/closing"
    first_start = sinks.read_if_present(spark, closing) is None
    ordered_spend.close_log(spark, closing, 0)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        issued = reward_rows(batch.where("crossed").select("seq", "customer_id", F.col("total_spend").alias("total_spent"), "email", "time"), F.col("time"), discount, coupon)
        sinks.append_changes(issued, f"{target}/rewards", epoch_id)
        sinks.append_changes(reward_outbox(issued, **message), f"{target}/outbox", epoch_id)
        if publish is not None:
            publish(issued)
        spent = batch.where("NOT crossed").select("customer_id", "email", "total_spend", "rewarded", F.lit(epoch_id).cast("long").alias("seq"))
        sinks.append_changes(spent, f"{target}/spend_state", epoch_id)
        batch.unpersist()

    def start(history: int = 0) -> StreamingQuery:
        rows = _once(spark, source, file_pattern, max_files_per_trigger, "customer_id", "price", "quantity", "email")
        updates = ordered_spend.spend_in_order(rows, opening, spark.readStream.schema(ordered_spend.POSITION).parquet(closing), threshold, reorder, history)
        timed = updates.withColumn("time", F.current_timestamp() if now is None else now)
        return _batch_sink(timed, apply, f"{checkpoint}/query", trigger, partitions=state_partitions)

    if "availableNow" not in trigger:
        return [start()]
    if max_files_per_trigger:
        start().awaitTermination()
    # One micro-batch reads all that is left, so the log may be closed with it.
    end = (read_sales(spark, source, file_pattern=file_pattern).agg(F.max("seq")).first()[0] or 0) + 2
    history = 0 if max_files_per_trigger else ordered_spend.history_end(spark, f"{checkpoint}/history", end if first_start else None)
    ordered_spend.close_log(spark, closing, end)
    return [start(history)]


def read_rewards(spark: SparkSession, target: str) -> DataFrame:
    return sinks.read_keyed_table(spark, f"{target}/rewards", "customer_id").select(*REWARD_COLUMNS)


def read_outbox(spark: SparkSession, target: str) -> DataFrame:
    return sinks.read_keyed_table(spark, f"{target}/outbox", "customer_id")


def read_spend_state(spark: SparkSession, target: str) -> DataFrame:
    return sinks.read_keyed_table(spark, f"{target}/spend_state", "customer_id")


# ---------------------------------------------------------------------------
# Metrics and the whole topology


def batch_metrics(
    spark: SparkSession, source: str, table: str, checkpoint: str,
    file_pattern: str | None = None, trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Per delivered batch: rows read (``<table>/read``), messages, and rows each branch passes (``<table>/passed``).

    Counts only; no raw field is written or logged.
    """
    read = sales_stream(spark, source, file_pattern, max_files_per_trigger).groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_read"))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    passed = _once(spark, source, file_pattern, max_files_per_trigger, "batch_id", "country", "latitude", "longitude").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count("country").alias("with_country"), F.count_if(located).alias("with_location")
    )
    return [
        _store_totals(counts, f"{table}/{name}", f"{checkpoint}/{name}", trigger, state_partitions)
        for name, counts in (("read", read), ("passed", passed))
    ]


def read_batch_metrics(spark: SparkSession, table: str) -> DataFrame:
    """Metrics per delivered batch, over every delivery of it."""
    read, passed = (sinks.read_keyed_table(spark, f"{table}/{name}", "batch_id") for name in ("read", "passed"))
    return read.join(passed, "batch_id")


def sales_processor(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    customers: DataFrame, transactions: DataFrame, country_counts: DataFrame, spend_state: DataFrame | None,
    file_pattern: str | None = None, trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """The whole sales topology: customer, transaction, country-count and reward branches over one feed.

    One query reads the feed and stores each of its micro-batches once, as
    columns, in ``<target>/messages``.  The branches stream from there, each
    with its own checkpoint, and read only the columns that they need.  The
    first micro-batches are stored before the branches start.
    """
    stored = sales_table_load(spark, source, target, f"{checkpoint}/feed", file_pattern, trigger, max_files_per_trigger, state_partitions)
    for query in stored:
        if "availableNow" in trigger:
            query.awaitTermination()
        else:
            query.processAllAvailable()
    messages = f"{target}/messages"
    common = {"trigger": trigger, "max_files_per_trigger": max_files_per_trigger, "state_partitions": state_partitions}
    return (
        stored
        + customer_table_load(spark, messages, f"{target}/customers", f"{checkpoint}/customers", customers, **common)
        + transaction_table_load(spark, messages, f"{target}/transactions", f"{checkpoint}/transactions", transactions, **common)
        + country_count_load(spark, messages, f"{target}/country_counts", f"{checkpoint}/country_counts", country_counts, **common)
        + reward_job(spark, messages, f"{target}/rewards", f"{checkpoint}/rewards", spend_state, **common)
    )
