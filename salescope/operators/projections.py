"""Per-message projections of the sales feed (stateless, batch or stream)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions import epoch_millis, geo_point, mask_card, usable_point
from salescope.schemas import CUSTOMER_COLUMNS

# Fields a transaction record requires (product_name may be null).
TRANSACTION_REQUIRED = ["order_id", "customer_id", "product_id", "timestamp", "quantity", "price"]


def customer_profiles(sales: DataFrame) -> DataFrame:
    """The six customer fields of every message with a customer id.

    One row per message, not de-duplicated per customer; values are copied
    unchanged, nulls included.
    """
    return sales.where(F.col("customer_id").isNotNull()).select("seq", *CUSTOMER_COLUMNS)


def has_transaction_fields() -> Column:
    cond = F.lit(True)
    for c in TRANSACTION_REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def transactions(sales: DataFrame, now: Column | None = None, extra: list[str] | tuple = ()) -> DataFrame:
    """Masked transaction records.

    Keeps ids, product name, quantity and price, turns the sale time into
    epoch milliseconds and masks the card; names, email and place are dropped
    unless listed in ``extra``.
    """
    return sales.where(has_transaction_fields()).select(
        "seq",
        "order_id",
        "customer_id",
        "product_id",
        "product_name",
        "quantity",
        "price",
        epoch_millis("timestamp", now).alias("timestamp"),
        mask_card("card_number").alias("card_masked"),
        *extra,
    )


def locations(sales: DataFrame) -> DataFrame:
    """Geo point and sale time of every message with a usable point.

    Both coordinates must be present and in range; (0, 0) counts.  The record
    key (customer id) travels with the point.
    """
    return sales.where(usable_point("latitude", "longitude")).select(
        "seq",
        "customer_id",
        geo_point("latitude", "longitude").alias("location"),
        "timestamp",
    )


def transaction_documents(sales: DataFrame, extra: list[str] | tuple = ()) -> DataFrame:
    """Searchable transaction documents, typed by the search mapping.

    Place fields are kept and the coordinates become a nested geo point, null
    when missing or out of range.  No card, name or email field is carried
    unless listed in ``extra``.
    """
    point = F.when(
        usable_point("latitude", "longitude"), geo_point("latitude", "longitude")
    )
    return sales.select(
        "seq",
        "order_id",
        "customer_id",
        "product_name",
        "product_id",
        "quantity",
        "price",
        "timestamp",
        "country",
        "city",
        point.alias("location"),
        *extra,
    )


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Lift nested struct fields to top-level ``parent<sep>child`` columns."""
    cols: list[Column] = []

    def walk(prefix: str, path: list[str], dtype) -> None:
        from pyspark.sql.types import StructType

        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(f"{prefix}{sep}{f.name}" if prefix else f.name, path + [f.name], f.dataType)
        else:
            ref = F.col(f"`{path[0]}`")
            for p in path[1:]:
                ref = ref.getField(p)
            cols.append(ref.alias(prefix))

    for field in df.schema.fields:
        walk(field.name, [field.name], field.dataType)
    return df.select(*cols)


# Field types of the search mapping and the Spark type each becomes.
MAPPING_TYPES = ("keyword", "text", "integer", "long", "double", "date", "geo_point", "boolean")


def apply_mapping(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Type documents by a search mapping ``{field: type}``.

    ``keyword`` and ``text`` become strings, ``integer``/``long``/``double``
    numbers, ``date`` a timestamp (epoch milliseconds are accepted) and
    ``geo_point`` a ``{lat, lon}`` struct (from such a struct or a
    ``"lat,lon"`` string).  Values that do not convert become null instead
    of failing the job.  Mapped fields absent from ``df`` are added as typed
    nulls; unmapped columns are kept unchanged after the mapped ones.
    """
    from pyspark.sql.types import NumericType, StructType

    out: list[Column] = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for field, kind in mapping.items():
        if kind not in MAPPING_TYPES:
            raise ValueError(f"unknown mapping type {kind!r} for {field}")
        present = field in types
        c = F.col(field) if present else F.lit(None)
        if kind in ("keyword", "text"):
            typed = c.cast("string")
        elif kind in ("integer", "long", "double", "boolean"):
            target = {"integer": "int", "long": "bigint", "double": "double", "boolean": "boolean"}[kind]
            typed = c.cast("string").try_cast(target) if present and not isinstance(types[field], NumericType) else c.cast(target)
        elif kind == "date":
            if present and isinstance(types[field], NumericType):
                typed = F.timestamp_millis(c.cast("long"))
            elif present and types[field].typeName() in ("timestamp", "timestamp_ntz", "date"):
                typed = c.cast("timestamp")
            else:
                typed = F.try_to_timestamp(c.cast("string"))
        else:
            if present and isinstance(types[field], StructType):
                typed = F.struct(c["lat"].cast("double").alias("lat"), c["lon"].cast("double").alias("lon"))
            elif present:
                parts = F.split(c.cast("string"), ",")
                typed = F.when(
                    F.size(parts) == 2,
                    F.struct(
                        F.trim(parts[0]).try_cast("double").alias("lat"),
                        F.trim(parts[1]).try_cast("double").alias("lon"),
                    ),
                )
            else:
                typed = F.lit(None).cast("struct<lat:double,lon:double>")
        out.append(typed.alias(field))
    rest = [F.col(f"`{c}`") for c in df.columns if c not in mapping]
    return df.select(*out, *rest)


# The transaction search mapping: ids and places as keywords, the product
# name as text, amounts as numbers, the sale time as a date and the place
# as a geo point.
TRANSACTION_MAPPING = {
    "order_id": "keyword",
    "customer_id": "keyword",
    "product_name": "text",
    "product_id": "keyword",
    "quantity": "integer",
    "price": "double",
    "timestamp": "date",
    "country": "keyword",
    "city": "keyword",
    "location": "geo_point",
}
