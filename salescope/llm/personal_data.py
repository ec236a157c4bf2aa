"""Personal data in texts: patterns propose, checksums confirm, nearby words decide.

Every kind has a pattern, a check of what it matched (Luhn for card numbers,
mod 97 for bank accounts) and a score.  Kinds that are sure by form are always
reported.  The others count only if words like "phone" or "account" near them
lift their score.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.tables import let

LIMIT = 0.5  # score from which an unsure span is reported
NEAR = 40  # characters before and after a span that are searched for context words
BLOCK = 512


class Kind(NamedTuple):
    name: str
    sure: bool
    hint: str  # a cheap pattern that every text with a match has
    pattern: str
    check: Callable[[Column], Column]
    score: float
    context: str


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _mod97(hit: Column) -> Column:
    """Whether a bank account number, rotated and with letters as 10 to 35, leaves 1 when divided by 97."""

    def onward(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    plain = F.translate(hit, " ", "")
    rotated = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
    return F.aggregate(F.regexp_extract_all(rotated, F.lit("."), F.lit(0)), F.lit(0), onward) == 1


# Runs are possessive and begin where no earlier character could begin them, so
# that long runs without a match are read once.
KINDS = (
    Kind("email", True, "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda hit: F.lit(True), 0.9, "mail|contact"),
    Kind(
        "ip", True, r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda hit: hit.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"), 0.6, "address|server|host|login",
    ),
    Kind(
        "card", True, r"[0-9](?:[ -]?[0-9]){13}", r"[0-9](?:[ -]?[0-9])++",
        lambda hit: F.length(_digits(hit)).between(14, 19) & F.call_function("luhn_check", _digits(hit)), 0.8, "card|visa|credit|payment",
    ),
    Kind("phone", True, r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", lambda hit: F.length(_digits(hit)).between(10, 15), 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", False, r"[A-Z]{2}[0-9]{2}", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])", _mod97, 0.6, "iban|bank|account|konto|cuenta|compte"),
    Kind(
        "local_phone", False, r"[0-9]{3}[ .-][0-9]{4}", r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        lambda hit: F.lit(True), 0.3, "phone|call|tel|mobile|fax",
    ),
)


def _running(numbers: Column) -> Column:
    """Sums of all earlier elements, for each element; blocks keep long arrays from growing one by one."""

    def sums(part: Column) -> Column:
        return F.aggregate(part, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    def joined(blocks: Column) -> Column:
        before = sums(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return F.flatten(F.transform(blocks, lambda b, i: F.transform(F.slice(b, 1, F.size(b) - 1), lambda x: x + F.get(before, i))))

    starts = F.sequence(F.lit(1), F.size(numbers), F.lit(BLOCK))
    return let(F.transform(starts, lambda s: sums(F.slice(numbers, s, F.lit(BLOCK)))), joined)


def _spans(text: Column, order: int, kind: Kind) -> Column:
    """Checked matches of ``kind`` with their places in code points.

    Splitting at the pattern gives the text between the matches; the lengths of
    both, added up, are the places.
    """

    def placed(hits: Column) -> Column:
        gaps = F.transform(F.split(text, kind.pattern, -1), lambda gap: F.length(gap))

        def ends(lengths: Column) -> Column:
            before = _running(F.zip_with(F.slice(lengths, 1, F.size(hits)), hits, lambda gap, hit: gap + F.length(hit)))

            def span(hit: Column, at: Column) -> Column:
                return F.struct(
                    at.alias("start"), F.lit(order).alias("order"), (at + F.length(hit)).alias("end"), F.lit(kind.name).alias("kind"), hit.alias("hit")
                )

            starts = F.zip_with(before, F.slice(lengths, 1, F.size(hits)), lambda b, gap: b + gap)
            return F.filter(F.zip_with(hits, starts, span), lambda s: kind.check(s["hit"]))

        return F.when(F.size(hits) > 0, let(gaps, ends))

    def scored(spans: Column) -> Column:
        def score(s: Column) -> Column:
            begin = F.greatest(s["start"] - NEAR, F.lit(0))
            around = F.lower(F.substr(text, begin + 1, s["end"] + NEAR - begin))
            return F.struct(
                s["start"].alias("start"), s["order"].alias("order"), s["end"].alias("end"), s["kind"].alias("kind"),
                F.round(F.lit(kind.score) + F.when(around.rlike(kind.context), 0.3).otherwise(0.0), 2).alias("score"),
            )

        return F.transform(spans, score)

    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,score:double>>")
    found = F.when(text.rlike(kind.hint), let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), placed))
    return F.coalesce(let(found, scored), none)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs`` (``doc_id``, ``text``).

    Returns the counts ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``,
    ``base_sha256`` (of the listed spans of these kinds), ``spans`` (all, as
    ``kind:start:end`` by start, in code points, end exclusive) and ``scores``
    in the same order.  Bank accounts and phone numbers without a country code
    are added if they reach the score and overlap no span of the four kinds.

    A null text counts as empty, repeated rows are searched alike, and other
    columns are ignored.
    """
    text = F.col("text")
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", *(_spans(text, i, kind).alias(kind.name) for i, kind in enumerate(KINDS))
    )
    sure = F.sort_array(F.concat(*(F.col(k.name) for k in KINDS if k.sure)))
    unsure = F.concat(*(F.col(k.name) for k in KINDS if not k.sure))
    counts = [F.size(k.name).cast("long").alias(f"n_{k.name}") for k in KINDS if k.sure]
    listed = found.select("doc_id", *counts, sure.alias("sure"), unsure.alias("unsure"))
    free = F.filter(
        "unsure", lambda u: (u["score"] >= LIMIT) & ~F.exists("sure", lambda s: (s["start"] < u["end"]) & (u["start"] < s["end"]))
    )
    return listed.withColumn("all", F.sort_array(F.concat("sure", free))).select(
        "doc_id", *(f"n_{k.name}" for k in KINDS if k.sure), F.sha2(_listed(F.col("sure")), 256).alias("base_sha256"),
        _listed(F.col("all")).alias("spans"), F.transform("all", lambda s: s["score"]).alias("scores"),
    )
