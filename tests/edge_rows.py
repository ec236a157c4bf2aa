"""Eight hand-made sale messages that pin the semantics (made up for tests)."""

from __future__ import annotations

import datetime as dt

from salescope.schemas import SALES_MESSAGE


def _ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


# seq, order, customer, product, time, name, qty, price, category, country, city,
# lat, lon, card, first, last, email
EDGE = [
    (1, "o1", "c1", "p1", "2024-01-22 23:59:59.999", "Apple iPhone 15", 4, 500.00, "Phones", "Kenya", "Nairobi", -1.286389, 36.817223, "0000-0000-0000-1111", "A", "One", "a@example.com"),
    (2, "o2", "c1", "p2", "2024-01-23 00:00:00.000", "Laptop Pro", 2, 1500.00, None, "Kenya", "Nairobi", -1.2, 36.817223, "1234", "A", "One", None),
    (3, "o3", "c1", "p3", "2024-01-25 00:00:00.000", "iPhone Case", 1, 100.00, "Phones", "Uganda", None, -1.19, 36.817223, "123", "A", "One", None),
    (4, "o4", "c2", "p2", "2024-01-26 00:00:00.000", "Laptop Pro", 1, 4999.99, None, None, None, None, 36.8, None, None, None, "b@example.com"),
    (5, "o5", "c3", "p4", "2024-01-27 00:00:00.000", "Television", 1, 6000.00, "Home", "kenya", "Mombasa", -4.0435, 39.6682, "", "C", "Three", None),
    (6, "o6", "c4", "p5", "2024-01-30 12:00:00.000", "Epiphone Guitar", 1, 99.99, "Music", "", None, 0.0, None, "00-12-34", "D", "Four", "d@example.com"),
    (7, "o6", "c4", "p5", "2024-01-24 00:00:00.000", "Epiphone Guitar", 2, 500.01, "Music", "Kenya", "Kisumu", 0.0, 0.0, "00-12-34", "D", "Four", ""),
    (8, "o8", "c5", "p1", "2024-01-30 12:00:00.001", "Apple iPhone 15", 1, 500.00, "Phones", "Uganda", "Kampala", 0.3476, 32.5825, "0000000000002222", "E", "Five", "e@example.com"),
]

EDGE_NOW = "2024-01-30 12:00:00"


def edge_rows(batch_of=lambda seq: 1) -> list[tuple]:
    """The edge messages as ``(seq, batch_id, ...)`` tuples."""
    return [(r[0], batch_of(r[0]), *r[1:4], _ts(r[4]), *r[5:]) for r in EDGE]


def edge_frame(spark, seqs=None, batch_of=lambda seq: 1):
    rows = [r for r in edge_rows(batch_of) if seqs is None or r[0] in seqs]
    return spark.createDataFrame(rows, SALES_MESSAGE)


def write_edge_folder(spark, folder: str) -> str:
    """Write the edge messages as a table folder's ``sale_events.parquet``."""
    edge_frame(spark).write.parquet(f"{folder}/sale_events.parquet")
    return folder
