"""Search and aggregation requests over the transaction documents.

Every request is a column predicate, a score expression or a grouped
aggregate over the document table, so a request is one distributed scan:

* ``match_text``     whole-token match, any query token is enough
* ``term``           exact keyword equality
* ``bool_query``     text clause (scored) AND exact filters (not scored)
* ``numeric_range``  inclusive bounds, either open
* ``time_range``     from midnight ``days`` back until ``now``
* ``geo_distance``   great-circle radius around a centre
* ``phrase_prefix``  autocomplete: consecutive tokens, last one as a prefix
* ``terms`` buckets  ``terms_count`` / ``terms_sum`` with ``top_buckets``

Scores are BM25 with exact, global corpus statistics, computed as scalar
subqueries so nothing is broadcast or collected by hand.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import days_ago, distance_km, is_finite, money, tokens, usable_point, utc_date
from salescope.functions.columns import EARTH_RADIUS_KM, MONEY_SCALE, line_amount

# BM25 parameters of the scorer (k1 and b).
BM25_K1 = 1.2
BM25_B = 0.75


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _text(text: Column | str | None) -> Column:
    return F.lit(text).cast("string") if text is None or isinstance(text, str) else text


def match_all() -> Column:
    return F.lit(True)


def _ascii_tokens(text: str | None) -> list[str] | None:
    """Query tokens when the text is plain ASCII, else None.

    For ASCII text the tokens are easy to state exactly in Python: runs of
    ASCII letters and digits, lower-cased.  Any other character may be a
    letter or digit to the tokenizer, so no shortcut is taken then.
    """
    if text is None or not text.isascii():
        return None
    return [t.lower() for t in re.findall(r"[A-Za-z0-9]+", text)]


def _asked(text: Column | str | None, words: list[str] | None) -> Column:
    """Tokens of a query text: a constant where ``words`` gives them or the text is plain ASCII.

    Otherwise the text is tokenized again for every document.
    """
    if words is None and isinstance(text, str):
        words = _ascii_tokens(text)
    return tokens(_text(text)) if words is None else F.array(*map(F.lit, words)).cast("array<string>")


def _contains_any(field: Column, words: list[str]) -> Column:
    """Cheap necessary condition: the lower-cased text contains a word."""
    low = F.lower(field)
    return reduce(lambda a, b: a | b, [low.contains(w) for w in words])


def match_text(
    field: Column | str, text: Column | str | None, field_tokens: Column | None = None, text_tokens: list[str] | None = None
) -> Column:
    """Documents whose field shares a whole token with ``text``.

    Case-insensitive; a null field never matches and a text without tokens
    matches nothing.  For literal ASCII text a substring test runs first, so
    the tokenizer only sees candidate rows.
    """
    f = _col(field)
    toks = tokens(f) if field_tokens is None else field_tokens
    exact = F.coalesce(F.arrays_overlap(toks, _asked(text, text_tokens)), F.lit(False))
    words = _ascii_tokens(text) if isinstance(text, str) else None
    if words == []:
        return F.lit(False)
    if words and field_tokens is None:
        return F.coalesce(_contains_any(f, words), F.lit(False)) & exact
    return exact


def term(field: Column | str, value: Column | str | None) -> Column:
    """Exact, case-sensitive equality; null never matches.

    Left as a plain comparison (null, not false, on a null field) so that
    Parquet can skip data with it; filters and ``count_if`` treat null as no
    match.
    """
    return _col(field) == _text(value)


def numeric_range(field: Column | str, gte: float | Column | None = None, lte: float | Column | None = None) -> Column:
    """Inclusive range; a null bound is open.

    NaN never matches and infinities match only an open bound; inverted
    bounds match nothing.
    """
    x = _col(field)
    lo = gte if isinstance(gte, Column) else F.lit(gte).cast("double")
    hi = lte if isinstance(lte, Column) else F.lit(lte).cast("double")
    cond = x.isNotNull() & ~F.isnan(x)
    if not isinstance(gte, Column):
        cond = cond if gte is None else cond & (x >= lo)
    else:
        cond = cond & (lo.isNull() | (x >= lo))
    if not isinstance(lte, Column):
        cond = cond if lte is None else cond & (x <= hi)
    else:
        cond = cond & (hi.isNull() | (x <= hi))
    return cond


def time_range(field: Column | str, days_back: int | Column, now: Column, day: Column | str | None = None) -> Column:
    """From midnight UTC ``days_back`` days before ``now`` until ``now``.

    ``day`` names a column holding the UTC date of ``field`` -- the
    partition column of a day-partitioned document table; the matching day
    range is added so that only those partitions are read.
    """
    x = _col(field)
    lower = days_ago(now, days_back)
    cond = (x >= lower) & (x <= now)
    if day is not None:
        cond = _col(day).between(utc_date(lower), utc_date(now)) & cond
    return cond


def point_of(lat: str = "latitude", lon: str = "longitude") -> Column:
    """True when the document has a usable geo point."""
    return usable_point(lat, lon)


def geo_distance(
    lat: Column | str,
    lon: Column | str,
    centre_lat: float | Column,
    centre_lon: float | Column,
    km: float | Column,
) -> Column:
    """Documents within ``km`` of the centre (inclusive).

    A latitude band comes first: the great-circle distance is never below the
    latitude arc, so the band loses no hit and lets Parquet skip row groups.
    """
    la = _col(lat)
    d = distance_km(la, lon, centre_lat, centre_lon)
    cond = d <= (km if isinstance(km, Column) else F.lit(float(km)))
    if not any(isinstance(v, Column) for v in (centre_lat, km)):
        band = math.degrees(float(km) / EARTH_RADIUS_KM) + 1e-9
        cond = la.between(float(centre_lat) - band, float(centre_lat) + band) & cond
    return cond


def phrase_prefix(
    field: Column | str, text: Column | str | None, field_tokens: Column | None = None, text_tokens: list[str] | None = None
) -> Column:
    """Autocomplete: the query tokens occur consecutively, the last as a prefix.

    Both token lists are joined with single spaces behind a leading space;
    tokens never contain spaces, so the query string can only match at token
    boundaries, whole for all but the last query token.
    """
    f = _col(field)
    q = _asked(text, text_tokens)
    doc = F.concat(F.lit(" "), F.array_join(tokens(f) if field_tokens is None else field_tokens, " "))
    needle = F.concat(F.lit(" "), F.array_join(q, " "))
    exact = F.coalesce((F.size(q) > 0) & doc.contains(needle), F.lit(False))
    words = _ascii_tokens(text) if isinstance(text, str) else None
    if words == []:
        return F.lit(False)
    if words and field_tokens is None:
        low = F.lower(f)
        every = reduce(lambda a, b: a & b, [low.contains(w) for w in words])
        return F.coalesce(every, F.lit(False)) & exact
    return exact


# ---------------------------------------------------------------------------
# Scoring


def query_tokens(spark, text: str | None) -> list[str]:
    """Distinct tokens of a query text, tokenized by the same expression."""
    return list(dict.fromkeys(many_query_tokens(spark, [text])[text])) if text is not None else []


def many_query_tokens(spark, texts: list[str | None]) -> dict:
    """Tokens of several query texts, in their order, from one small job.

    Query texts are request parameters, not data: a handful of strings.
    """
    wanted = sorted({t for t in texts if t is not None})
    if not wanted:
        return {}
    rows = spark.createDataFrame([(t,) for t in wanted], "text string").select(
        "text", tokens("text").alias("t")
    ).collect()
    return {r["text"]: list(r["t"] or []) for r in rows}


def term_frequency(toks: Column, t: str) -> Column:
    """Occurrences of token ``t`` in a token array."""
    return F.size(F.filter(toks, lambda x: x == F.lit(t)))


def bm25_part(tf: Column, length: Column, holding: Column, documents: Column, mean_length: Column) -> Column:
    """What one query token adds to a document's score.

    ``holding`` of all ``documents`` contain the token.
    """
    idf = F.log(F.lit(1.0) + (documents - holding + F.lit(0.5)) / (holding + F.lit(0.5)))
    norm = F.lit(BM25_K1) * (F.lit(1 - BM25_B) + F.lit(BM25_B) * length / mean_length)
    return F.when(tf > 0, idf * F.lit(BM25_K1 + 1) * tf / (tf + norm)).otherwise(F.lit(0.0))


def bm25_score(docs: DataFrame, field: str, terms: list[str], field_tokens: Column | None = None) -> Column:
    """BM25 score of ``field`` for the given query tokens.

    Corpus statistics are global and exact: N and the mean length are taken
    over documents with a non-null field, document frequencies over the same
    documents.  They come from one aggregate over ``docs``, evaluated once
    as a scalar subquery.
    """
    toks = tokens(F.col(field)) if field_tokens is None else field_tokens
    doc_toks = tokens(F.col(field))
    stats = docs.where(F.col(field).isNotNull()).agg(
        F.struct(
            F.count(F.col(field)).cast("double").alias("n"),
            F.avg(F.size(doc_toks)).alias("avgdl"),
            *[F.count_if(F.array_contains(doc_toks, t)).cast("double").alias(f"df{i}") for i, t in enumerate(terms)],
        ).alias("s")
    )
    s = stats.select("s").scalar()
    n, avgdl = s.getField("n"), s.getField("avgdl")
    dl = F.size(toks)
    score = F.lit(0.0)
    for i, t in enumerate(terms):
        score = score + bm25_part(term_frequency(toks, t), dl, s.getField(f"df{i}"), n, avgdl)
    return score


def scored_matches(docs: DataFrame, field: str, text: str | None, filters: Column | None = None) -> DataFrame:
    """``(seq, score)`` of documents matching ``text`` on ``field``.

    ``filters`` are extra conditions that must hold and add nothing to the
    score; statistics always cover the whole document table.
    """
    spark = docs.sparkSession
    terms = query_tokens(spark, text)
    cond = match_text(field, text)
    if filters is not None:
        cond = cond & filters
    return docs.where(cond).select("seq", bm25_score(docs, field, terms).alias("score"))


def top_hits(hits: DataFrame, size: int, score: str = "score") -> DataFrame:
    """The ``size`` best hits by score, ties by ``seq``; ``rank`` from 1.

    A top-k (``TakeOrderedAndProject``): each task keeps its own best ``size``
    rows, so only ``size`` rows per task reach the final merge.
    """
    best = hits.orderBy(F.desc(score), F.asc("seq")).limit(int(size))
    w = Window.orderBy(F.desc(score), F.asc("seq"))
    return best.withColumn("rank", F.row_number().over(w).cast("long"))


# ---------------------------------------------------------------------------
# Buckets


def terms_count(docs: DataFrame, field: str) -> DataFrame:
    """``(key, doc_count)`` per non-null value of ``field``, compared exactly."""
    return (
        docs.where(F.col(field).isNotNull())
        .groupBy(F.col(field).alias("key"))
        .agg(F.count(F.lit(1)).alias("doc_count"))
    )


def terms_sum(docs: DataFrame, field: str, metric: Column, scale: int = MONEY_SCALE) -> DataFrame:
    """``(key, doc_count, total_revenue)`` per non-null value of ``field``.

    ``metric`` is summed as an exact decimal over rows where it is non-null;
    a bucket with no such row totals 0.
    """
    return (
        docs.where(F.col(field).isNotNull())
        .groupBy(F.col(field).alias("key"))
        .agg(
            F.count(F.lit(1)).alias("doc_count"),
            F.coalesce(F.sum(metric), F.lit(0)).cast("double").alias("total_revenue"),
        )
    )


def price_metric(scale: int = MONEY_SCALE) -> Column:
    """Unit price as an exact decimal, null when unusable (quantity ignored)."""
    return F.when(is_finite("price"), money("price", scale))


def line_amount_metric(scale: int = MONEY_SCALE) -> Column:
    """Price x quantity as an exact decimal, null when unusable."""
    return F.when(
        is_finite("price") & F.col("quantity").isNotNull(), line_amount("price", "quantity", scale)
    )


def top_buckets(buckets: DataFrame, size: int, with_rank: bool = False) -> DataFrame:
    """The ``size`` largest buckets by count, ties by key in binary order."""
    best = buckets.orderBy(F.desc("doc_count"), F.asc("key")).limit(int(size))
    if with_rank:
        w = Window.orderBy(F.desc("doc_count"), F.asc("key"))
        best = best.withColumn("rank", F.row_number().over(w).cast("long"))
    return best
