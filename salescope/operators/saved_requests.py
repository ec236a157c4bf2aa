"""Many saved search requests at once: requests are rows that meet documents by joins.

Nothing about the requests is collected or turned into a plan of its own, so a
hundred thousand of them cost joins and not a longer query.  Documents are first
counted per value that requests look at (a name, a country, a price, a place);
requests then meet these counts by

* the exact value, for keyword terms;
* tokens and beginnings of tokens, for texts;
* the number of values at or below each bound, for ranges of prices and times;
* the cells of a grid that a circle touches, for places.

Every join only finds candidates; the predicates of ``operators.search`` decide.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import days_ago, distance_km, tokens, usable_point
from salescope.functions.columns import EARTH_RADIUS_KM
from salescope.session import cut_lineage

KEYWORDS = ("country", "city", "customer_id", "order_id", "product_id", "category", "product_name")
NUMBERS = ("price", "quantity", "timestamp")
# Grid levels that circles are covered at; cells halve in height from level to level.
LEVELS = list(range(0, 22, 3))


def hit_counts(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Number of matching documents per request: ``request_id`` and ``hits``.

    ``docs`` holds every document once.  Requests of other kinds are left out;
    one that lacks a value that its kind needs, like one that matches nothing,
    has 0 hits.
    """
    requests = cut_lineage(requests.where(F.col("kind").isin("match_all", "count", "term", "match", "bool", "phrase_prefix", "range", "time_range", "geo_distance")), "requests")
    docs = cut_lineage(docs.select(*KEYWORDS, "price", "quantity", "timestamp", "latitude", "longitude"), "request_documents")
    everything = requests.where(F.col("kind").isin("match_all", "count")).select(
        "request_id", docs.agg(F.count(F.lit(1)).alias("n")).select("n").scalar().alias("hits")
    )
    found = everything
    for part in (_text_hits(docs, requests), _range_hits(docs, requests), _place_hits(docs, requests)):
        found = found.unionByName(part)
    sums = found.groupBy("request_id").agg(F.sum("hits").alias("hits"))
    return requests.select("request_id").join(sums, "request_id", "left").select("request_id", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"))


def _text_hits(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Hits of terms and texts, found per distinct value instead of per document."""
    # A clause on the country goes with texts on product names only.
    place = F.when(F.col("kind") == "bool", F.col("term_value"))
    field = F.when(F.col("kind") == "term", F.col("field")).otherwise(F.coalesce("field", F.lit("product_name")))
    asked = requests.where(F.col("kind").isin("term", "match", "bool", "phrase_prefix") & ((F.col("kind") != "bool") | F.col("term_value").isNotNull())).select(
        "request_id", "kind", field.alias("field"), F.when(F.col("kind") == "term", F.col("term_value")).otherwise(F.col("text")).alias("text"), place.alias("place")
    ).where("text IS NOT NULL")
    # Equal requests are answered once.
    same = ["kind", "field", "text", "place"]
    distinct = asked.select(*same).distinct()
    pairs = F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("value"), F.lit(None).cast("string").alias("country")) for name in KEYWORDS])
    named = F.array(F.struct(F.lit("product_name").alias("field"), F.col("product_name").alias("value"), F.col("country").alias("country")))
    wanted = distinct.select("field", F.col("place").isNotNull().alias("placed")).distinct()
    both = F.when(F.col("country").isNull(), pairs).otherwise(F.concat(pairs, named))
    values = docs.select(F.explode(both).alias("v")).select("v.*").where("value IS NOT NULL")
    values = values.withColumn("placed", F.col("country").isNotNull()).join(wanted, ["field", "placed"], "left_semi")
    values = cut_lineage(values.groupBy("field", "value", "country").agg(F.count(F.lit(1)).alias("n")), "request_values")

    keys = F.explode(F.array_distinct(_value_keys(F.col("value"))))
    request_keys = F.when(F.col("kind") == "term", F.array(F.concat(F.lit("="), "text"))).when(
        F.col("kind") == "phrase_prefix", F.slice(_phrase_keys(tokens("text")), 1, 1)
    ).otherwise(F.transform(tokens("text"), lambda t: F.concat(F.lit("w"), t)))
    candidates = distinct.withColumn("key", F.explode(F.array_distinct(request_keys))).join(
        values.withColumn("key", keys), ["field", "key"]
    ).where(F.col("place").eqNullSafe(F.col("country")))
    phrase = F.concat(F.lit(" "), F.array_join(tokens("value"), " ")).contains(F.concat(F.lit(" "), F.array_join(tokens("text"), " ")))
    matching = candidates.where((F.col("kind") != "phrase_prefix") | phrase).select(*same, "value", "n").distinct()
    hits = matching.groupBy(*same).agg(F.sum("n").alias("hits"))
    equal = [asked[c].eqNullSafe(hits[c]) for c in same]
    return asked.join(hits, (asked["text"] == hits["text"]) & equal[0] & equal[1] & equal[3]).select("request_id", "hits")


def _phrase_keys(words: Column) -> Column:
    """What the first word of a phrase must meet: a whole word, or the beginning of one if it is the last."""
    return F.transform(words, lambda t: F.concat(F.when(F.size(words) > 1, F.lit("w")).otherwise(F.lit("p")), t))


def _value_keys(value: Column) -> Column:
    """Everything that a request may ask a value for: itself, its words and their beginnings."""
    words = tokens(value)
    beginnings = F.flatten(F.transform(words, lambda t: F.transform(F.sequence(F.lit(1), F.length(t)), lambda k: F.concat(F.lit("p"), F.substring(t, F.lit(1), k)))))
    return F.concat(F.array(F.concat(F.lit("="), value)), F.transform(words, lambda t: F.concat(F.lit("w"), t)), beginnings)


def _range_hits(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Hits of ranges: values at or below the upper bound, less those below the lower one.

    Bounds are sorted in with the values, and counts run over the whole order.
    """

    def number(name: str) -> Column:
        return F.unix_micros(name).cast("double") if name == "timestamp" else F.col(name).cast("double")

    values = docs.select(F.explode(F.array(*[F.struct(F.lit(name).alias("field"), number(name).alias("x")) for name in NUMBERS])).alias("v")).select("v.*")
    values = values.where("x IS NOT NULL AND NOT isnan(x)").groupBy("field", "x").agg(F.count(F.lit(1)).alias("n"))
    timed = F.col("kind") == "time_range"
    low = F.when(timed, F.unix_micros(days_ago(F.col("now_ts"), F.col("days_back"))).cast("double")).otherwise(F.coalesce("gte", F.lit(float("-inf"))))
    high = F.when(timed, F.unix_micros("now_ts").cast("double")).otherwise(F.coalesce("lte", F.lit(float("inf"))))
    field = F.coalesce("field", F.when(timed, F.lit("timestamp")).otherwise(F.lit("price")))
    asked = requests.where((F.col("kind") == "range") | timed & F.col("days_back").isNotNull())
    bounds = asked.select("request_id", field.alias("field"), F.explode(F.array(F.struct(low.alias("x"), F.lit(0).alias("turn")), F.struct(high.alias("x"), F.lit(2).alias("turn")))).alias("b"))
    points = values.select("field", "x", F.lit(1).alias("turn"), "n", F.lit(None).cast("long").alias("request_id")).unionByName(
        bounds.select("field", "b.x", "b.turn", F.lit(0).cast("long").alias("n"), "request_id")
    )
    order = ["field", "x", "turn"]
    parts = cut_lineage(cut_lineage(points, "request_bounds").repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "request_bounds")
    totals = parts.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()  # one number per partition
    before = [0, *accumulate(r["n"] for r in totals)]
    starts = docs.sparkSession.createDataFrame([(r["part"], b) for r, b in zip(totals, before)], "part int, before long")
    running = F.sum("n").over(Window.partitionBy("part").orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    counted = parts.withColumn("running", running).where("request_id IS NOT NULL").join(F.broadcast(starts), "part")
    signed = F.when(F.col("turn") == 2, F.col("before") + F.col("running")).otherwise(-F.col("before") - F.col("running"))
    return counted.groupBy("request_id").agg(F.greatest(F.sum(signed), F.lit(0)).alias("hits"))


def cell(lat: Column, lon: Column, level: Column) -> tuple[Column, Column]:
    """Row and column of a place in a grid of ``2**level`` rows and twice as many columns."""
    rows = F.pow(F.lit(2.0), level)
    return F.least(F.floor((lat + 90) / 180 * rows), rows - 1).cast("long"), F.pmod(F.floor((lon + 180) / 180 * rows), 2 * rows).cast("long")


def circle_cells(requests: DataFrame) -> DataFrame:
    """The grid cells that every circle touches: columns ``level``, ``row`` and ``column`` are added.

    The level is the finest at which the circle is at most 8 cells high and wide.
    A circle around a pole touches every column, one across the date line goes on
    at the other side.
    """
    radius = F.col("distance_km") / EARTH_RADIUS_KM
    height = F.degrees(radius) + 1e-6
    # The widest meridians that touch the circle; none do if a pole lies inside.
    polar = F.abs("lat") + height >= 90
    width = F.when(polar, F.lit(180.0)).otherwise(F.degrees(F.asin(F.least(F.sin(radius) / F.cos(F.radians("lat")), F.lit(1.0)))) + 1e-6)
    level = F.lit(0)
    for finer in LEVELS[1:]:
        level = F.when(F.greatest("height", "width") * 2 <= 8 * 180 / 2**finer, F.lit(finer)).otherwise(level)
    sized = requests.where("lat IS NOT NULL AND lon IS NOT NULL AND distance_km >= 0").select("*", height.alias("height"), width.alias("width")).withColumn("level", level)
    step = F.lit(180.0) / F.pow(F.lit(2.0), F.col("level"))
    rows = F.pow(F.lit(2.0), F.col("level")).cast("long")
    first_row = F.floor((F.greatest(F.col("lat") - F.col("height"), F.lit(-90.0)) + 90) / step)
    last_row = F.least(F.floor((F.least(F.col("lat") + F.col("height"), F.lit(90.0)) + 90) / step), rows - 1)
    first, last = (F.floor((F.col("lon") + side * F.col("width") + 180) / step) for side in (-1, 1))
    columns = F.array_distinct(F.transform(F.sequence(first, last), lambda c: F.pmod(c, 2 * rows)))
    return sized.withColumn("row", F.explode(F.sequence(F.least(first_row, last_row), last_row))).withColumn("column", F.explode(columns)).drop("height", "width")


def _place_hits(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Hits of circles: only places in cells that a circle touches are measured."""
    circles = circle_cells(requests.where(F.col("kind") == "geo_distance").select("request_id", "lat", "lon", "distance_km"))
    levels = circles.select("level").distinct()  # at most one row per grid level
    places = docs.where(usable_point("latitude", "longitude")).groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    row, column = cell(F.col("latitude"), F.col("longitude"), F.col("level"))
    placed = places.withColumn("level", F.explode(F.array(*map(F.lit, LEVELS)))).join(F.broadcast(levels), "level").select("*", row.alias("row"), column.alias("column"))
    near = circles.join(placed, ["level", "row", "column"]).where(distance_km("latitude", "longitude", F.col("lat"), F.col("lon")) <= F.col("distance_km"))
    return near.groupBy("request_id").agg(F.sum("n").alias("hits"))
