"""Sales analytics on Spark.

One feed of sale events becomes customer profiles, card-masked transactions,
geo points, running counts per country, lifetime customer spend and once-only
loyalty rewards.  The derived data is kept in upserted and append-only tables
and answers full-text, autocomplete, range, geo-radius and bucketed
aggregation requests.  Every job is a DataFrame plan, so the same functions
serve batch tables and Structured Streaming.

Layout:

* ``schemas``      declared record schemas (never inferred)
* ``functions``    column expressions (card mask, tokens, distances, ...)
* ``sources``      readers for the sales feed, Avro files and raw topic payloads
* ``operators``    DataFrame -> DataFrame building blocks
* ``plans``        named jobs over a folder of tables
* ``streaming``    Structured Streaming jobs and the tables they write
"""

__all__ = ["schemas", "session"]
