"""URL filter: block and allow rules, and a tree of path templates for the rest.

Rules judge the urls that they fit.  Their verdicts, and the known quality of
texts that other pages hold, are the labels from which the rest is judged.  The
paths of every host form a tree.  Segments that vary (they hold digits, are
very long, or have too many siblings) become a wildcard, and branches whose
shares of blocked pages can't be told from their siblings' are merged.  A
template is rejected if the share of blocked pages among its labelled ones,
smoothed towards the share of all pages, is high enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.tables import ascii_lower, let, small_side
from salescope.session import cut_lineage

WILD = "*"
VARIABLE = r"[0-9]|^.{32}"
UNSEEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"
BLOCK_TAG = r"(?i)</?(?:p|br|div|h[1-6]|li|[uo]l|t[dhr]|table|title|body|article|section|main|nav|header|footer|blockquote)\b[^>]*>"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (host, then start of the path) that fits; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _longest_line(text: Column) -> Column:
    """Hash of the line of ``text`` with the most letters and digits, by these alone; null if there are none."""
    lines = F.split(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", ""), "\n")
    longest = F.array_max(F.transform(lines, lambda line: F.struct(F.length(line).alias("n"), line.alias("line"))))
    return let(longest, lambda found: F.when(found["n"] > 0, F.xxhash64(found["line"])))


def labels_by_text(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``page_id`` and ``bad`` of the ``pages`` (``page_id``, ``html``) that hold a labelled document.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1).  A page holds a document if their longest lines are
    the same.  Where several documents share theirs, most of them decide; a
    tie gives no label.
    """
    shown = F.regexp_replace(F.translate(F.regexp_replace("html", UNSEEN, " "), "\n", " "), BLOCK_TAG, "\n")
    held = pages.select("page_id", _longest_line(F.regexp_replace(shown, r"<[^>]*>|&#?\w+;", "")).alias("line"))
    known = docs.select("doc_id", _longest_line(F.col("text")).alias("line")).join(labels.select("doc_id", "quality"), "doc_id")
    known = known.where("line IS NOT NULL").groupBy("line").agg(F.avg("quality").alias("quality")).where("quality != 0.5")
    return held.join(small_side(cut_lineage(known, "urls")), "line").select("page_id", (F.col("quality") < 0.5).alias("bad"))


def _rated(branches: DataFrame, keys: list[str]) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")]
    return branches.groupBy(*keys).agg(*sums)


def path_templates(branches: DataFrame, most_siblings: int = 50, apart: float = 2.0) -> DataFrame:
    """Generalise the paths of every host, level by level.

    ``branches`` has ``host``, ``key`` (the first segments of a path) and its
    ``pages``, ``labelled`` and ``blocked``.  Adds ``template``.  A node with
    more than ``most_siblings`` children becomes a wildcard below its parent,
    and so do labelled children less than ``apart`` standard errors away from
    all labelled pages of the parent.  Children without labels join them if
    there are at least two labelled ones and all of them are that close.

    A path that is the only one below its node keeps the rest of its segments
    as they are, so that there are only as many levels as paths branch off.
    """
    tree = branches.withColumn("template", F.array().cast("array<string>"))
    done, level = [], 0
    while True:
        paths = tree.groupBy("host", "template").agg(F.count("*").alias("paths"))
        tree = tree.join(paths, ["host", "template"]).withColumn("open", (F.size("key") > level) & (F.col("paths") > 1)).drop("paths")
        tree = cut_lineage(tree.withColumn("segment", F.get("key", F.lit(level))), "urls")
        rest = F.slice("key", level + 1, F.greatest(F.size("key") - level, F.lit(0)))
        done.append(tree.where("NOT open").select(*branches.columns, F.concat("template", rest).alias("template")))
        tree = tree.where("open").drop("open")
        if tree.isEmpty():
            return reduce(DataFrame.union, done)
        children = _rated(tree, ["host", "template", "segment"])
        parents = _rated(children, ["host", "template"]).join(
            children.groupBy("host", "template").agg(F.count("*").alias("siblings")), ["host", "template"]
        )
        parents = parents.select("host", "template", "siblings", F.col("labelled").alias("all_labelled"), F.col("blocked").alias("all_blocked"))
        share, own = (F.col("all_blocked") + 1) / (F.col("all_labelled") + 2), (F.col("blocked") + 1) / (F.col("labelled") + 2)
        alike = (F.col("labelled") > 0) & (F.abs(own - share) <= apart * F.sqrt(share * (1 - share) / (F.col("labelled") + 2)))
        compared = children.join(parents, ["host", "template"]).withColumn("alike", alike)
        uniform = compared.where("labelled > 0").groupBy("host", "template").agg(((F.count("*") > 1) & F.bool_and("alike")).alias("uniform"))
        general = (F.col("siblings") > most_siblings) | F.col("alike") | ((F.col("labelled") == 0) & F.col("uniform"))
        merged = compared.join(uniform, ["host", "template"], "left").select(
            "host", "template", "segment", F.when(general, WILD).otherwise(F.col("segment")).alias("general")
        )
        tree = tree.join(merged, ["host", "template", "segment"]).withColumn("template", F.concat("template", F.array("general")))
        tree, level = tree.drop("segment", "general"), level + 1


def judge_urls(
    pages: DataFrame,
    block: Sequence[str] = (),
    allow: Sequence[str] = (),
    purity: float = 0.9,
    prior_pages: float = 5.0,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Verdict on the url of every row of ``pages`` (``page_id``, ``url``).

    ``labels`` (``page_id``, ``bad``) says which pages without a rule are known
    to be bad or good.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (``allow``
    or ``block``), ``template`` and ``blocked_share``, the template's smoothed
    share of blocked pages; it counts as ``prior_pages`` pages at the share of
    all labelled ones.  Where no rule fits, a template is blocked from a share
    of ``purity`` on, but never without a labelled page of its own.

    A null url, or one without ``://``, has an empty host and path and forms a
    template of its own.  Repeated rows are judged alike and count each.  Other
    columns are ignored.  Without rules and ``labels`` nothing is blocked.
    """
    ruled = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = ruled.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), [*block, *allow]))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    keyed = ruled.withColumn("key", F.transform(segments, lambda s: F.when(s.rlike(VARIABLE), WILD).otherwise(s)))
    blocks = F.col("rule").isin(list(block))
    keyed = keyed.withColumn("ruled", F.when(blocks, "block").when(F.col("rule").isNotNull(), "allow"))
    if labels is None:
        keyed = keyed.withColumn("bad", F.lit(None).cast("boolean"))
    else:
        keyed = keyed.join(labels.groupBy("page_id").agg(F.max("bad").alias("bad")), "page_id", "left")
    keyed = cut_lineage(keyed.withColumn("label", F.coalesce("ruled", F.when(F.col("bad"), "block").when(~F.col("bad"), "allow"))), "urls")
    branches = keyed.groupBy("host", "key").agg(
        F.count("*").alias("pages"), F.count("label").alias("labelled"), F.count_if(F.col("label") == "block").alias("blocked")
    )
    tree = cut_lineage(path_templates(branches), "urls")
    overall = tree.agg(F.sum("blocked") / F.greatest(F.sum("labelled"), F.lit(1))).first()[0] or 0.0
    share = (F.col("blocked") + prior_pages * overall) / (F.col("labelled") + prior_pages)
    rated = _rated(tree, ["host", "template"]).select("host", "template", "labelled", share.alias("blocked_share"))
    judged = tree.select("host", "key", "template").join(rated, ["host", "template"])
    return keyed.join(judged, ["host", "key"]).select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when((F.col("labelled") > 0) & (F.col("blocked_share") >= purity), "block").otherwise("allow")).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "blocked_share",
    )
