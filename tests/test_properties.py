"""Column functions and skew-safe operators against brute-force Python."""

from __future__ import annotations

import math
import random

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salescope import functions as fn
from salescope.operators import search
from salescope.operators.ranking import global_rank

# Characters for generated text: ASCII, accented Latin, Cyrillic, Greek, CJK,
# other digit forms, punctuation and the blanks the feed carries.
ALPHABET = "abcXYZ019 -_.,'/é Üøñаяπ中³٣\t\n \u0001"

texts = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12))
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def py_mask(card):
    if card is None or len(card) < 4:
        return "****"
    return "****-****-****-" + card[-4:]


def py_tokens(text):
    if text is None:
        return None
    return [t.lower() for t in regex.findall(r"[\p{L}\p{N}]+", text)]


def py_usable(email):
    return email is not None and any(ord(c) > 0x20 for c in email)


def py_prefix(name, query):
    q, d = py_tokens(query) or [], py_tokens(name)
    if not q or d is None:
        return False
    k = len(q)
    for i in range(len(d) - k + 1):
        if d[i : i + k - 1] == q[:-1] and d[i + k - 1].startswith(q[-1]):
            return True
    return False


@SETTINGS
@given(values=st.lists(texts, min_size=1, max_size=20), query=texts)
def test_text_functions_match_python(spark, values, query):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select(
        "i",
        fn.mask_card("v").alias("mask"),
        fn.tokens("v").alias("tokens"),
        fn.has_recipient("v").alias("usable"),
        search.phrase_prefix("v", query).alias("prefix"),
        search.match_text("v", query).alias("match"),
    ).collect()
    for r in rows:
        v = values[r["i"]]
        assert r["mask"] == py_mask(v)
        assert r["tokens"] == py_tokens(v)
        assert r["usable"] == py_usable(v)
        assert r["prefix"] == py_prefix(v, query)
        want_match = bool(set(py_tokens(v) or []) & set(py_tokens(query) or []))
        assert r["match"] == want_match


def test_distance_guards_nulls(spark):
    df = spark.createDataFrame([(None, 1.0), (1.0, None), (0.0, 0.0)], "lat double, lon double")
    got = [r[0] for r in df.select(fn.distance_km("lat", "lon", 0.0, 0.0)).collect()]
    assert got[:2] == [None, None] and got[2] == 0.0


def _messages(seed: int, n: int):
    rng = random.Random(seed)
    rows = []
    for seq in range(n):
        hot = rng.random() < 0.4
        cust = "hot" if hot else f"c{rng.randint(0, 6)}"
        email = rng.choice([None, None, "", " ", f"{cust}@example.com", f"{cust}.{seq}@example.com"])
        rows.append((seq * 3 + 7, cust, round(rng.uniform(-50, 900), 2), rng.randint(-1, 4), email,
                     rng.choice([None, "Kenya", "kenya", "", " Kenya "])))
    return rows


def test_global_rank_is_dense_and_ordered(spark):
    rng = random.Random(3)
    rows = [(i, float(rng.randint(0, 20))) for i in range(500)]
    df = spark.createDataFrame(rows, "seq long, score double")
    ranked = global_rank(df, [F.desc("score"), F.asc("seq")], partitions=7).collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 501))
    assert [(r["seq"], r["score"]) for r in got] == want


def test_apply_mapping_types_and_fills_absent_fields(spark):
    from salescope.operators.projections import apply_mapping

    df = spark.createDataFrame([("7", "1706000000000", "1.5,2.5", "x"), ("seven", None, "bad", "y")],
                               "qty string, ts string, loc string, name string")
    out = apply_mapping(df, {"qty": "integer", "ts": "text", "loc": "geo_point", "price": "double", "name": "keyword"})
    assert out.columns == ["qty", "ts", "loc", "price", "name"]
    rows = out.collect()
    assert rows[0]["qty"] == 7 and rows[1]["qty"] is None
    assert (rows[0]["loc"]["lat"], rows[0]["loc"]["lon"]) == (1.5, 2.5)
    assert rows[1]["loc"] is None and rows[0]["price"] is None
    ms = spark.createDataFrame([(1706000000000,)], "t long")
    assert str(apply_mapping(ms, {"t": "date"}).first()["t"]) == "2024-01-23 08:53:20"
