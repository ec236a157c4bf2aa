"""Search and aggregation jobs over the transaction documents.

Documents are the distinct non-tombstone messages of the sales feed.  Filters
run before de-duplication (copies are identical), and every job selects only
the columns it needs so the Parquet scan reads no others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope import functions as fn
from salescope.operators import saved_requests, search
from salescope.operators.aggregates import document_count as _document_count
from salescope.operators.messages import documents
from salescope.operators.ranking import global_rank
from salescope.plans.reports import sales_rows
from salescope.sources import read_table

# Parameters of the documented example requests.
GEO_CENTRE = (-1.286389, 36.817223)
GEO_RADIUS_KM = 10.0
PRICE_RANGE = (100.0, 500.0)
PINNED_NOW = "2024-03-30 12:00:00"

# Document fields a keyword term may target.
TERM_FIELDS = ("country", "city", "customer_id", "order_id", "product_id", "category", "product_name")


def _ts(now) -> Column:
    return now if isinstance(now, Column) else fn.utc_timestamp(now)


def document_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of transaction documents."""
    return _document_count(documents(sales_rows(spark, folder), columns=[]))


def match_all(spark: SparkSession, folder: str) -> DataFrame:
    """``seq`` of every document."""
    return documents(sales_rows(spark, folder), columns=[])


def match_text(spark: SparkSession, folder: str, text: str = "widget", field: str = "product_name") -> DataFrame:
    """Documents whose ``field`` shares a whole token with ``text``."""
    return documents(sales_rows(spark, folder), search.match_text(field, text), [])


def term_match(spark: SparkSession, folder: str, field: str = "country", value: str = "Kenya") -> DataFrame:
    """Documents whose keyword ``field`` equals ``value`` exactly."""
    if field not in TERM_FIELDS:
        raise ValueError(f"{field} is not a keyword field")
    return documents(sales_rows(spark, folder), search.term(field, value), [])


def numeric_range(spark: SparkSession, folder: str, gte: float | None = PRICE_RANGE[0], lte: float | None = PRICE_RANGE[1]) -> DataFrame:
    """Documents whose price lies within the inclusive bounds (``None`` is open)."""
    return documents(sales_rows(spark, folder), search.numeric_range("price", gte, lte), [])


def time_range(spark: SparkSession, folder: str, days: int = 7, now=PINNED_NOW) -> DataFrame:
    """Documents from midnight UTC ``days`` before ``now`` until ``now``."""
    return documents(sales_rows(spark, folder), search.time_range("timestamp", days, _ts(now)), [])


def phrase_prefix(spark: SparkSession, folder: str, text: str = "wid", field: str = "product_name") -> DataFrame:
    """Autocomplete: documents holding the query tokens consecutively, the last as a prefix."""
    return documents(sales_rows(spark, folder), search.phrase_prefix(field, text), [])


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Search tokens of every document's product name."""
    docs = documents(sales_rows(spark, folder), F.col("product_name").isNotNull(), ["product_name"])
    return docs.select("seq", fn.tokens("product_name").alias("tokens"))


def distance_km(spark: SparkSession, folder: str, centre: tuple[float, float] = GEO_CENTRE) -> DataFrame:
    """Great-circle distance of every located document from ``centre``."""
    locs = documents(sales_rows(spark, folder), search.point_of(), ["latitude", "longitude"])
    return locs.select(
        "seq", fn.distance_km("latitude", "longitude", centre[0], centre[1]).alias("distance_km")
    )


def geo_distance(
    spark: SparkSession, folder: str, centre: tuple[float, float] = GEO_CENTRE, km: float = GEO_RADIUS_KM
) -> DataFrame:
    """Located messages within ``km`` of ``centre`` with their distance.

    Like the geo index, this covers every message with a usable point,
    tombstones aside (a tombstone has no point).
    """
    cond = search.point_of() & search.geo_distance("latitude", "longitude", centre[0], centre[1], km)
    docs = documents(sales_rows(spark, folder), cond, ["latitude", "longitude"])
    return docs.select(
        "seq", fn.distance_km("latitude", "longitude", centre[0], centre[1]).alias("distance_km")
    )


def _scoring_docs(spark: SparkSession, folder: str) -> DataFrame:
    # Scores and their corpus statistics only involve documents with a name.
    return documents(sales_rows(spark, folder), F.col("product_name").isNotNull(), ["product_name", "country"])


def relevance_rank(spark: SparkSession, folder: str, text: str = "phone") -> DataFrame:
    """Text hits for ``text`` with their BM25 score and their rank over all hits."""
    hits = search.scored_matches(_scoring_docs(spark, folder), "product_name", text)
    return global_rank(hits, [F.desc("score"), F.asc("seq")])


def top_hits(spark: SparkSession, folder: str, text: str = "phone", size: int = 10) -> DataFrame:
    """The ``size`` best-scored text hits for ``text``, ranked."""
    hits = search.scored_matches(_scoring_docs(spark, folder), "product_name", text)
    return search.top_hits(hits, size).select("seq", "score", "rank")


def bool_query(spark: SparkSession, folder: str, text: str = "phone", country: str = "Kenya") -> DataFrame:
    """Text hits on the product name restricted to one country, scored by the text clause only."""
    hits = search.scored_matches(
        _scoring_docs(spark, folder), "product_name", text, filters=search.term("country", country)
    )
    return hits.select("seq", "score")


def terms_count(spark: SparkSession, folder: str, field: str = "country", size: int = 10) -> DataFrame:
    """The ``size`` largest buckets of ``field`` by document count."""
    docs = documents(sales_rows(spark, folder), F.col(field).isNotNull(), [field])
    return search.top_buckets(search.terms_count(docs, field), size)


def terms_sum(spark: SparkSession, folder: str, field: str = "product_name", size: int = 10) -> DataFrame:
    """The ``size`` largest buckets of ``field`` with the sum of unit prices (quantity ignored)."""
    docs = documents(sales_rows(spark, folder), F.col(field).isNotNull(), [field, "price"])
    return search.top_buckets(search.terms_sum(docs, field, search.price_metric()), size)


def revenue_per_product_with_quantity(spark: SparkSession, folder: str, size: int = 10) -> DataFrame:
    """The ``size`` largest product-name buckets with the sum of price times quantity."""
    docs = documents(sales_rows(spark, folder), F.col("product_name").isNotNull(), ["product_name", "price", "quantity"])
    return search.top_buckets(
        search.terms_sum(docs, "product_name", search.line_amount_metric()), size
    )


def top_buckets(spark: SparkSession, folder: str, field: str = "city", size: int = 5) -> DataFrame:
    """The ``size`` largest city buckets, ranked."""
    docs = documents(sales_rows(spark, folder), F.col(field).isNotNull(), [field])
    return search.top_buckets(search.terms_count(docs, field), size, with_rank=True)


def days_ago(spark: SparkSession, folder: str) -> DataFrame:
    """Lower bound of every saved time-range request: ``now_ts`` minus ``days_back`` days, at midnight UTC."""
    req = read_table(spark, folder, "search_requests").where(F.col("kind") == "time_range")
    return req.select("request_id", fn.days_ago("now_ts", "days_back").alias("lower_bound"))


def sales_per_country_last_7_days(
    spark: SparkSession, folder: str, days: int = 7, now=PINNED_NOW, size: int = 10
) -> DataFrame:
    """Country buckets of the documents of the last ``days`` days."""
    cond = search.time_range("timestamp", days, _ts(now)) & F.col("country").isNotNull()
    docs = documents(sales_rows(spark, folder), cond, ["country"])
    return search.top_buckets(search.terms_count(docs, "country"), size)


def geo_radius_sales_by_country(
    spark: SparkSession, folder: str, centre: tuple[float, float] = GEO_CENTRE, km: float = GEO_RADIUS_KM
) -> DataFrame:
    """Documents within ``km`` of ``centre`` per country, with the sum of line amounts."""
    cond = search.point_of() & search.geo_distance("latitude", "longitude", centre[0], centre[1], km)
    docs = documents(sales_rows(spark, folder), cond, ["country", "price", "quantity"])
    return docs.groupBy("country").agg(
        F.count(F.lit(1)).alias("doc_count"),
        F.coalesce(F.sum(search.line_amount_metric()), F.lit(0)).cast("double").alias("total"),
    )


def autocomplete_suggestions(spark: SparkSession, folder: str, text: str = "wid", size: int = 10) -> DataFrame:
    """Product names to suggest for a typed prefix, most sold first."""
    docs = documents(sales_rows(spark, folder), search.phrase_prefix("product_name", text), ["product_name"])
    buckets = search.top_buckets(search.terms_count(docs, "product_name"), size)
    return buckets.select(F.col("key").alias("suggestion"), "doc_count")


# ---------------------------------------------------------------------------
# Saved requests

HIT_KINDS = ("match", "term", "bool", "range", "time_range", "geo_distance", "phrase_prefix", "match_all", "count")
BUCKET_KINDS = ("terms", "terms_sum")
DEFAULT_BUCKETS = 10
# Values without which a request of a kind matches nothing.
NEEDED_VALUES = {
    "match": ["text"], "term": ["field", "term_value"], "bool": ["text", "term_value"], "time_range": ["days_back"],
    "geo_distance": ["lat", "lon", "distance_km"], "phrase_prefix": ["text"],
}


def request_predicate(req, name_tokens: Column | None = None, text_tokens: dict[str, list[str]] | None = None) -> Column:
    """The document predicate of one saved request (a Row).

    ``name_tokens`` is an already computed token column of ``product_name``,
    so that many requests share one tokenization per document; ``text_tokens``
    has the tokens of request texts, so that none is tokenized per document.
    """
    kind = req["kind"]
    field = req["field"]

    def toks(f):
        return name_tokens if (name_tokens is not None and f == "product_name") else None

    if kind in ("match_all", "count", "terms", "terms_sum"):
        return F.lit(True)
    if any(req[value] is None for value in NEEDED_VALUES.get(kind, ())):
        return F.lit(False)
    if kind in ("match", "bool", "phrase_prefix"):
        field = field or "product_name"
    words = (text_tokens or {}).get(req["text"])
    if kind == "match":
        return search.match_text(field, req["text"], toks(field), words)
    if kind == "term":
        return search.term(field, req["term_value"])
    if kind == "bool":
        return search.match_text(field, req["text"], toks(field), words) & search.term("country", req["term_value"])
    if kind == "range":
        return search.numeric_range(field or "price", req["gte"], req["lte"])
    if kind == "time_range":
        return search.time_range(field or "timestamp", int(req["days_back"]), F.lit(req["now_ts"]))
    if kind == "geo_distance":
        return search.point_of() & search.geo_distance(
            "latitude", "longitude", req["lat"], req["lon"], req["distance_km"]
        )
    if kind == "phrase_prefix":
        return search.phrase_prefix(field, req["text"], toks(field), words)
    raise ValueError(f"unknown request kind {kind!r}")


def _requests(spark: SparkSession, folder: str, kinds) -> list:
    """The saved request definitions.

    Requests are query text, not data: the table is read to build one column
    expression per request, the way a search service parses a request before
    running it against the index.
    """
    req = read_table(spark, folder, "search_requests").where(F.col("kind").isin(*kinds))
    return req.orderBy("request_id").collect()


def _search_docs(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["seq", "order_id", "customer_id", "product_id", "product_name", "category",
            "quantity", "price", "timestamp", "country", "city", "latitude", "longitude"]
    return documents(sales_rows(spark, folder), columns=cols)


def saved_request_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Matching documents per saved search request; requests and documents meet by joins."""
    return saved_requests.hit_counts(_search_docs(spark, folder), read_table(spark, folder, "search_requests"))


RESULT_SCHEMA = (
    "request_id long, kind string, total long, rank long, seq long, score double, "
    "key string, doc_count long, total_revenue double"
)
# Salt buckets of the two-level top-k: a request matching every document is
# ranked in this many tasks first, then merged from their best rows only.
TOP_K_SALT = 64


def _result_columns(df: DataFrame, rid, kind) -> DataFrame:
    """Shape partial results to the common result schema."""
    have = set(df.columns)
    cols = []
    for spec in RESULT_SCHEMA.split(", "):
        name, dtype = spec.split()
        if name == "request_id" and rid is not None:
            cols.append(F.lit(rid).cast(dtype).alias(name))
        elif name == "kind" and kind is not None:
            cols.append(F.lit(kind).alias(name))
        elif name in have:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def _bm25_parts(docs: DataFrame, text_tokens: dict[str, list[str]]):
    """Score builders for many text queries from one statistics aggregate.

    Documents may appear more than once in ``docs``; each counts once.
    """
    per_text = {text: list(dict.fromkeys(words)) for text, words in text_tokens.items()}
    terms = sorted({w for ws in per_text.values() for w in ws})
    name_tokens = F.col("name_tokens")
    # Only the length and the query terms of a name are shuffled, not the name.
    held = F.array_intersect(name_tokens, F.array(*[F.lit(w) for w in terms]).cast("array<string>"))
    named = docs.where(F.col("product_name").isNotNull()).select(
        "seq", F.size(name_tokens).alias("length"), F.array_sort(held).alias("held")
    ).distinct()
    stats = named.agg(
        F.struct(
            F.count(F.lit(1)).cast("double").alias("n"),
            F.avg("length").alias("avgdl"),
            *[F.count_if(F.array_contains("held", w)).cast("double").alias(f"df{i}") for i, w in enumerate(terms)],
        ).alias("s")
    ).select("s").scalar()
    index = {w: i for i, w in enumerate(terms)}
    dl = F.size(name_tokens)

    def score(text: str) -> Column:
        total = F.lit(0.0)
        for w in per_text[text]:
            tf = search.term_frequency(name_tokens, w)
            total = total + search.bm25_part(tf, dl, stats.getField(f"df{index[w]}"), stats.getField("n"), stats.getField("avgdl"))
        return total

    return score


def _top_per_request(pairs: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """The ``size`` best ``(request_id, seq, score)`` pairs of each request.

    The largest size is a literal, so that Spark ranks and cuts before the
    shuffle.  Two levels: first per (request, salt bucket), then per request over at
    most ``size`` rows of each bucket, so no task ranks a whole request.
    """
    size_of = F.create_map(*[x for rid, n in sizes.items() for x in (F.lit(rid), F.lit(n))])
    order = [F.desc("score"), F.asc("seq")]
    salted = pairs.withColumn("_salt", F.pmod(F.xxhash64("seq"), F.lit(TOP_K_SALT)))
    first = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy("request_id", "_salt").orderBy(*order))
    ).where((F.col("_r") <= max(sizes.values(), default=0)) & (F.col("_r") <= size_of[F.col("request_id")]))
    ranked = first.withColumn(
        "rank", F.row_number().over(Window.partitionBy("request_id").orderBy(*order)).cast("long")
    )
    return ranked.where(F.col("rank") <= size_of[F.col("request_id")]).select("request_id", "rank", "seq", "score")


def _best_per_task(scored: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """The best ``(request_id, seq, score)`` of every task: for each request as many documents as its size.

    ``scored`` has ``seq`` and then a column of scores per request, in the order
    of ``sizes``, null where the request does not match.  No task sorts or
    passes on all its matches.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def best(seqs: list[np.ndarray], scores: list[np.ndarray], size: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
            seq, score = np.concatenate(seqs), np.concatenate(scores)
            order = np.lexsort((seq, -score))
            seq, score = seq[order], score[order]
            # Copies of a document have the same score, so they follow each other.
            first = np.concatenate(([True], seq[1:] != seq[:-1]))
            return [seq[first][:size]], [score[first][:size]]

        held = {request: ([], []) for request in sizes}
        for batch in batches:
            seq = batch.column(0).to_numpy(zero_copy_only=False)
            for (request, size), column in zip(sizes.items(), batch.columns[1:]):
                at = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
                if len(at):
                    seqs, scores = held[request]
                    seqs.append(seq[at])
                    scores.append(column.to_numpy(zero_copy_only=False)[at])
                    if sum(map(len, seqs)) > 2 * size:
                        held[request] = best(seqs, scores, size)
        for request, (seqs, scores) in held.items():
            if seqs:
                (seq,), (score,) = best(seqs, scores, sizes[request])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seq), request, np.int64)), pa.array(seq), pa.array(score)], ["request_id", "seq", "score"])

    return scored.mapInArrow(each, "request_id long, seq long, score double")


def _request_tokens(spark: SparkSession, requests: list) -> dict[str, list[str]]:
    return search.many_query_tokens(spark, [r["text"] for r in requests])


def _ranked_hits(docs: DataFrame, shown: list) -> DataFrame:
    """The best hits of every request: ``(request_id, rank, seq, score)``.

    One scan scores each document for the requests that it matches; only the
    best of each task are shuffled.  Documents may appear more than once in
    ``docs``.
    """
    name_tokens = F.col("name_tokens")
    text_tokens = _request_tokens(docs.sparkSession, shown)
    texts = {r["text"]: text_tokens[r["text"]] for r in shown if r["kind"] in ("match", "bool") and r["text"] is not None}
    score = _bm25_parts(docs, texts) if texts else None

    def score_of(r) -> Column:
        scored = r["kind"] in ("match", "bool") and r["text"] is not None
        return F.when(request_predicate(r, name_tokens, text_tokens), score(r["text"]) if scored else F.lit(1.0))

    sizes = {int(r["request_id"]): int(r["size"]) for r in shown}
    scored = docs.select("seq", *[score_of(r).alias(f"_s{i}") for i, r in enumerate(shown)])
    return _top_per_request(_best_per_task(scored, sizes).distinct(), sizes)


def search_index(index: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer saved document searches from the stored index alone.

    Returns the first ``size`` hits of each request by score, ties by ``seq``.
    """
    reqs = requests.where(F.col("kind").isin(*HIT_KINDS) & (F.col("kind") != "count") & (F.col("size") > 0)).collect()
    if not reqs:
        return index.sparkSession.createDataFrame([], "request_id long, rank long, seq long, score double")
    return _ranked_hits(index, reqs)


def saved_request_results(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved request's hits or buckets, as a search service returns them.

    Per request one summary row (``rank`` 0) gives ``total``, the number of
    matching documents; then up to ``size`` ranked rows follow: hits
    (``seq``, ``score``) for searches, buckets (``key``, ``doc_count`` and
    for ``terms_sum`` ``total_revenue``) for aggregations.  Text requests are
    scored by BM25, all others score 1.0; hits tie by ``seq``.  A ``terms``
    request of size 0 returns the default ten buckets.

    The documents are materialised once; all searches then share one scan
    that scores each document for the requests it matches, and each bucket
    field is aggregated once.
    """
    from salescope.session import cut_lineage

    reqs = _requests(spark, folder, HIT_KINDS + BUCKET_KINDS)
    docs = cut_lineage(_search_docs(spark, folder).withColumn("name_tokens", fn.tokens("product_name")))
    name_tokens = F.col("name_tokens")
    kinds = spark.createDataFrame([(int(r["request_id"]), r["kind"]) for r in reqs], "request_id long, kind string")

    searches_ = [r for r in reqs if r["kind"] in HIT_KINDS]
    shown = [r for r in searches_ if int(r["size"]) > 0 and r["kind"] != "count"]

    # Totals of searches (count_if per request) and of bucket requests.
    text_tokens = _request_tokens(spark, searches_)
    totals = docs.agg(
        *[F.count_if(request_predicate(r, name_tokens, text_tokens)).alias(f"h{i}") for i, r in enumerate(searches_)],
        *[F.count(F.col(r["field"])).alias(f"b{i}") for i, r in enumerate(reqs) if r["kind"] in BUCKET_KINDS],
    )
    pairs_sql = [f"{int(r['request_id'])}L, h{i}" for i, r in enumerate(searches_)]
    pairs_sql += [f"{int(r['request_id'])}L, b{i}" for i, r in enumerate(reqs) if r["kind"] in BUCKET_KINDS]
    summary = totals.selectExpr(f"stack({len(pairs_sql)}, {', '.join(pairs_sql)}) AS (request_id, total)")
    summary = _result_columns(summary.join(kinds, "request_id").withColumn("rank", F.lit(0)), None, None)
    parts = [summary]

    if shown:
        top = _ranked_hits(docs, shown)
        parts.append(_result_columns(top.join(kinds, "request_id"), None, None))

    for field in sorted({r["field"] for r in reqs if r["kind"] in BUCKET_KINDS}):
        buckets = search.terms_sum(docs, field, search.price_metric())
        for r in [x for x in reqs if x["kind"] in BUCKET_KINDS and x["field"] == field]:
            best = search.top_buckets(buckets, int(r["size"]) or DEFAULT_BUCKETS, with_rank=True)
            if r["kind"] == "terms":
                best = best.drop("total_revenue")
            parts.append(_result_columns(best, int(r["request_id"]), r["kind"]))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
