"""Quality rules: plain limits, then robust outliers among a source's own documents.

The minimum covariance determinant (MCD) describes the bulk of a group by the
mean and covariance of the densest part of it.  It starts from the documents
nearest to the medians and repeats one step: estimate from the part, then take
as the next part the documents nearest to the estimate.  Each step lowers the
determinant.  Documents far from the estimate, by Mahalanobis distance, are
rejected; they had no say in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.tables import SPACE, WORD, let, small_side
from salescope.session import cut_lineage

SYMBOLS = "#*$%&|<>"


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more."""

    def covered(places: Column) -> Column:
        # Each window covers three words, fewer if the next one begins sooner.
        own = F.transform(places, lambda p, i: F.coalesce(F.least(F.get(places, i + 1) - p, F.lit(3)), F.lit(3)))
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    def twice(ranked: Column) -> Column:
        same = F.transform(
            ranked, lambda w, i: F.when((F.get(ranked, i - 1)["h"] == w["h"]) | (F.get(ranked, i + 1)["h"] == w["h"]), w["i"])
        )
        return let(F.sort_array(F.array_compact(same)), covered)

    def repeated(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(ranked, twice))

    first = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    windows = F.transform(first, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return let(windows, repeated)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts that the rules need; null texts count as empty."""
    text = F.coalesce("text", F.lit(""))

    def counts(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), _repeated_words(words).cast("long").alias("n_repeat_words"))

    def repeats(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return docs.select(
        "doc_id", "lang", "source", let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), counts).alias("c"),
        F.length(F.regexp_replace(text, f"{SPACE}+", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, repeats).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "lang", "source", "c.n_words", "word_chars", "n_symbols", "n_dup_lines", "c.n_repeat_words")


def _vector() -> list[Column]:
    """Statistics on scales where a source's documents lie roughly evenly around their mean."""
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log(words),
        F.log((F.col("word_chars") + 1) / words),
        F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        F.sqrt(F.col("n_repeat_words") / words),
    ]


# Spread below which a statistic's differences don't count, in the order of the vector.
LEAST_SPREAD = (0.3, 0.08, 0.08, 0.12)


def _distance(x: list[str]) -> Column:
    """Squared Mahalanobis distance of the columns ``x`` from ``mean`` under the Cholesky factor ``low``."""

    def onward(done: list[Column]) -> Column:
        i = len(done)
        if i == len(x):
            return sum((z * z for z in done[1:]), done[0] * done[0])
        rest = F.col(x[i]) - F.col("mean")[i]
        for j, z in enumerate(done):
            rest = rest - F.col("low")[i][j] * z
        return let(rest / F.col("low")[i][i], lambda z: onward([*done, z]))

    return onward([])


def _factor(moments: DataFrame, x: list[str]) -> DataFrame:
    """Adds ``mean`` and ``low``, the Cholesky factor of the covariance, to per-group sums."""
    n = len(x)
    out = moments.withColumn("mean", F.array(*(F.col(f"s{i}") / F.col("n") for i in range(n))))
    for i in range(n):
        for j in range(i + 1):
            value = F.col(f"s{i}_{j}") / F.col("n") - F.col("mean")[i] * F.col("mean")[j]
            for k in range(j):
                value = value - F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}")
            if i == j:
                value = F.sqrt(F.greatest(value, F.lit(0.0)) + F.lit(LEAST_SPREAD[i] ** 2))
            else:
                value = value / F.col(f"l{j}_{j}")
            out = out.withColumn(f"l{i}_{j}", value)
    rows = [F.array(*(F.col(f"l{i}_{j}") if j <= i else F.lit(0.0) for j in range(n))) for i in range(n)]
    return out.select("group", "mean", F.array(*rows).alias("low"))


def robust_estimates(vectors: DataFrame, x: list[str], part: float = 0.75, steps: int = 3) -> DataFrame:
    """MCD estimate per ``group`` of a written table: ``mean``, ``low`` and ``scale``.

    ``scale`` makes the median squared distance that of normal data.
    """
    n = len(x)
    quartiles = vectors.groupBy("group").agg(*(F.percentile_approx(c, [0.25, 0.5, 0.75]).alias(f"q{i}") for i, c in enumerate(x)))
    spread = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35, F.lit(LEAST_SPREAD[i])) for i in range(n)]
    estimate = quartiles.select(
        "group", F.array(*(F.col(f"q{i}")[1] for i in range(n))).alias("mean"),
        F.array(*(F.array(*(spread[i] if i == j else F.lit(0.0) for j in range(n))) for i in range(n))).alias("low"),
    )
    for _ in range(steps):
        estimate = cut_lineage(estimate, "outliers")
        far = vectors.join(small_side(estimate), "group").select("group", *x, _distance(x).alias("far"))
        edge = cut_lineage(far.groupBy("group").agg(F.percentile_approx("far", part).alias("edge")), "outliers")
        near = far.join(small_side(edge), "group").where("far <= edge")
        sums = [F.sum(c).alias(f"s{i}") for i, c in enumerate(x)]
        products = [F.sum(F.col(x[i]) * F.col(x[j])).alias(f"s{i}_{j}") for i in range(n) for j in range(i + 1)]
        estimate = _factor(near.groupBy("group").agg(F.count("*").alias("n"), *sums, *products), x)
    estimate = cut_lineage(estimate, "outliers")
    middle = vectors.join(small_side(estimate), "group").groupBy("group").agg(F.percentile_approx(_distance(x), 0.5).alias("middle"))
    normal = n * (1 - 2 / (9 * n)) ** 3  # median of a chi-squared variable with n degrees of freedom
    return cut_lineage(estimate.join(middle, "group").withColumn("scale", F.greatest(F.col("middle") / F.lit(normal), F.lit(1.0))), "outliers")


def judge_quality(docs: DataFrame, distance: float = 4.0, least_group: int = 100) -> DataFrame:
    """Keep or reject every row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``).

    Returns the counts ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``, then ``base_failed`` (fewer than 50
    words, or more than half of them repeated), ``kept`` and ``distance``, the
    Mahalanobis distance from the documents of the same language and source.

    A document is rejected if ``base_failed`` or farther than ``distance``;
    99.7 % of normally distributed documents lie within the default.
    Where fewer than ``least_group`` documents of a language and source pass
    the base rules, all documents of the language are the measure, and where
    these are too few as well, all documents.  A null language or source
    is a group of its own, a null text counts as empty, repeated rows are
    judged alike, and other columns are ignored.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = cut_lineage(text_statistics(docs).withColumn("base_failed", failed), "outliers")
    x = [f"x{i}" for i in range(len(_vector()))]
    levels = {"own": F.to_json(F.array("lang", "source")), "wide": F.to_json(F.array("lang")), "all": F.lit("all")}
    vectors = counted.select("*", *(c.alias(name) for name, c in levels.items()), *(c.alias(name) for name, c in zip(x, _vector())))
    sizes = cut_lineage(vectors.groupBy("own", "wide").agg(F.count_if(~F.col("base_failed")).alias("n")), "outliers")
    totals = sizes.groupBy("wide").agg(F.sum("n").alias("total"))
    group = F.when(F.col("n") >= least_group, F.col("own")).when(F.col("total") >= least_group, F.col("wide")).otherwise("all")
    chosen = cut_lineage(sizes.join(totals, "wide").select("own", group.alias("group")), "outliers")
    used = small_side(cut_lineage(chosen.select("group").distinct(), "outliers"))
    passed = vectors.where(~F.col("base_failed")).select(F.explode(F.array(*levels)).alias("group"), *x).join(used, "group", "left_semi")
    estimates = small_side(robust_estimates(cut_lineage(passed, "outliers"), x))
    measured = vectors.join(small_side(chosen), "own").join(estimates, "group", "left").withColumn("distance", F.sqrt(_distance(x) / F.col("scale")))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= distance, F.lit(True))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "distance"
    )
