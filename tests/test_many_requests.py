"""Thousands of saved requests against each document, one by one.  Requests and documents are made up for this test."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

from salescope.functions.columns import EARTH_RADIUS_KM
from salescope.operators import saved_requests
from salescope.schemas import SEARCH_REQUEST

WORDS = ["red", "Red", "phone", "phones", "case", "über", "x", ""]
NOW = datetime(2024, 3, 30, 12, tzinfo=timezone.utc)
DOCUMENT = (
    "seq long, order_id string, customer_id string, product_id string, product_name string, category string, quantity int, "
    "price double, timestamp timestamp, country string, city string, latitude double, longitude double"
)


def kilometres(a: float, b: float, c: float, d: float) -> float:
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1, math.sqrt(h)))


def matches(r: dict, d: dict) -> bool:
    kind, name = r["kind"], (d["product_name"] or "").lower().split()
    words = (r["text"] or "").lower().split()
    if kind in ("match", "bool"):
        return bool(set(name) & set(words)) and (kind == "match" or r["term_value"] is not None and d["country"] == r["term_value"])
    if kind == "phrase_prefix":
        return bool(words) and (" " + " ".join(words)) in " " + " ".join(name)
    if kind == "term":
        return r["term_value"] is not None and d[r["field"]] == r["term_value"]
    if kind == "range":
        price = d["price"]
        return price is not None and not math.isnan(price) and (r["gte"] is None or price >= r["gte"]) and (r["lte"] is None or price <= r["lte"])
    if kind == "time_range":
        start = (NOW - timedelta(days=r["days_back"])).replace(hour=0) if r["days_back"] is not None else None
        return start is not None and d["timestamp"] is not None and start <= d["timestamp"] <= NOW
    if kind == "geo_distance":
        known = None not in (d["latitude"], d["longitude"], r["lat"]) and abs(d["latitude"]) <= 90 and abs(d["longitude"]) <= 180
        return known and kilometres(d["latitude"], d["longitude"], r["lat"], r["lon"]) <= r["distance_km"]
    return True


def test_requests_as_rows_find_what_each_finds_alone(spark):
    rng = random.Random(3)
    name = lambda: " ".join(rng.choices(WORDS, k=rng.randint(0, 3)))
    lat = lambda: rng.choice([90.0, -90.0, 89.9, 0.0, rng.uniform(-90, 90)])
    lon = lambda: rng.choice([180.0, -180.0, 179.9, -179.9, 0.0, rng.uniform(-180, 180)])
    price = lambda: rng.choice([None, 1.0, 2.0, math.inf, math.nan, 1e17, -3.5])
    docs = [
        dict(seq=i, order_id=None, customer_id="c", product_id="p", product_name=rng.choice([None, name()]), category=None, quantity=1, price=price(),
             timestamp=rng.choice([None, NOW, NOW - timedelta(hours=rng.randint(0, 200))]), country=rng.choice([None, "", "Kenya", "kenya"]), city="x",
             latitude=rng.choice([None, 95.0, lat(), lat()]), longitude=lon())
        for i in range(200)
    ]
    kinds = ["match", "bool", "phrase_prefix", "term", "range", "time_range", "geo_distance", "match_all", "count"]
    requests = []
    for i in range(1500):
        kind = rng.choice(kinds)
        row = {f.name: None for f in SEARCH_REQUEST.fields} | dict(request_id=i, kind=kind, size=1, now_ts=NOW)
        row |= dict(text=rng.choice([None, name(), name(), name()]), term_value=rng.choice([None, "", "Kenya"]), days_back=rng.choice([None, 0, 3]))
        row["field"] = "country" if kind == "term" else None
        row |= dict(gte=rng.choice([None, 1.0, 2.0, 1e16]), lte=rng.choice([None, 1.0, 1.5, 1e18]))
        row |= dict(lat=rng.choice([None, lat(), lat(), lat()]), lon=lon(), distance_km=rng.choice([0.0, 1.0, 30.0, 900.0, 9000.0, 30000.0]))
        requests.append(row)
    want = {r["request_id"]: sum(matches(r, d) for d in docs) for r in requests}
    columns = DOCUMENT.replace(",", "").split()[::2]
    frame = spark.createDataFrame([tuple(d[c] for c in columns) for d in docs], DOCUMENT)
    asked = spark.createDataFrame([tuple(r[f.name] for f in SEARCH_REQUEST.fields) for r in requests], SEARCH_REQUEST)
    got = {r["request_id"]: r["hits"] for r in saved_requests.hit_counts(frame, asked).collect()}
    assert {i: (requests[i]["kind"], got.get(i), n) for i, n in want.items() if got.get(i) != n} == {}
    assert saved_requests.hit_counts(frame, asked.limit(0)).count() == 0
    assert {r["hits"] for r in saved_requests.hit_counts(frame.limit(0), asked).collect()} == {0}
