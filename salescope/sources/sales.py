"""Reading the sales feed and the saved tables under declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope import schemas

# Declared schema of each saved table, by table name.
TABLE_SCHEMAS = {
    "sale_events": schemas.SALES_MESSAGE,
    "legacy_sale_events": schemas.LEGACY_SALES_MESSAGE,
    "customer_rows": schemas.CUSTOMER,
    "transaction_rows": schemas.TRANSACTION,
    "spend_state": schemas.SPEND_STATE,
    "country_count_rows": schemas.COUNTRY_COUNT,
    "search_requests": schemas.SEARCH_REQUEST,
}


def read_sales(
    spark: SparkSession,
    source: str,
    streaming: bool = False,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The sales feed as ``(seq, batch_id, <sale event fields>)``.

    ``source`` is a Parquet file or folder.  In streaming form it must be a
    folder that receives one file per delivered micro-batch; ``file_pattern``
    restricts which names in ``source`` belong to the feed, be they files or
    folders of files.  The schema is declared, never inferred, and rows are
    returned as stored: nothing is trimmed, filtered or de-duplicated here.
    """
    if file_pattern:
        # In braces even a plain name is a pattern, which a stream may follow to a single file.
        source = f"{source.rstrip('/')}/{{{file_pattern}}}"
    if streaming:
        reader = spark.readStream.schema(schemas.SALES_MESSAGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        return reader.parquet(source)
    return spark.read.schema(schemas.SALES_MESSAGE).parquet(source)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A saved table ``<folder>/<name>.parquet`` under its declared schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
