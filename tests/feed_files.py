"""Writing sales-feed files for streaming tests, one file per delivery."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from salescope.schemas import MESSAGE_COLUMNS

ARROW_SCHEMA = pa.schema(
    [
        ("seq", pa.int64()), ("batch_id", pa.int64()), ("order_id", pa.string()), ("customer_id", pa.string()),
        ("product_id", pa.string()), ("timestamp", pa.timestamp("us", tz="UTC")), ("product_name", pa.string()),
        ("quantity", pa.int32()), ("price", pa.float64()), ("category", pa.string()), ("country", pa.string()),
        ("city", pa.string()), ("latitude", pa.float64()), ("longitude", pa.float64()), ("card_number", pa.string()),
        ("first_name", pa.string()), ("last_name", pa.string()), ("email", pa.string()),
    ]
)


def deliver(folder: str, name: str, rows: list[tuple], order: int) -> str:
    """Write one delivered batch as ``<folder>/<name>.parquet``.

    Modification times follow ``order``: the file source takes files in
    modification-time order.
    """
    os.makedirs(folder, exist_ok=True)
    cols = {c: [r[i] for r in rows] for i, c in enumerate(MESSAGE_COLUMNS)}
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(pa.table(cols, schema=ARROW_SCHEMA), path)
    stamp = 1_700_000_000 + order * 10
    os.utime(path, (stamp, stamp))
    return path
