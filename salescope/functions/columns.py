"""Scalar column functions.

Each function takes and returns ``Column`` objects (a string is read as a
column name), so the expressions stay inside whole-stage code generation and
work the same in batch and streaming plans.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from salescope.schemas import PAYLOAD_COLUMNS

# Mean earth radius used by the search engine's great-circle distance, in km.
EARTH_RADIUS_KM = 6371.0087714

# Word characters of the search tokenizer: Unicode letters and numbers.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Fixed parts of the card mask.
MASK_SHORT = "****"
MASK_PREFIX = "****-****-****-"

# Default decimal scale of money amounts: prices carry cents.
MONEY_SCALE = 2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_card(card: Column | str) -> Column:
    """``****`` for a missing or short card, else the last four characters.

    Characters, not digits, are kept: ``00-12-34`` becomes
    ``****-****-****-2-34``.  Never null.
    """
    c = _col(card)
    return F.when(c.isNull() | (F.char_length(c) < 4), F.lit(MASK_SHORT)).otherwise(
        F.concat(F.lit(MASK_PREFIX), F.substring(c, -4, 4))
    )


def to_text(value: Column | str) -> Column:
    """String form of any value; null stays null."""
    return _col(value).cast("string")


def epoch_millis(ts: Column | str, now: Column | None = None) -> Column:
    """Milliseconds since the epoch, or ``now`` when the time is missing."""
    fallback = F.current_timestamp() if now is None else now
    return F.unix_millis(F.coalesce(_col(ts), fallback))


def is_finite(x: Column | str) -> Column:
    """True for a non-null number that is neither NaN nor infinite.

    Spark orders NaN above every number, so one comparison covers all cases.
    """
    return F.coalesce(F.abs(_col(x)) < F.lit(float("inf")), F.lit(False))


def money(price: Column | str, scale: int = MONEY_SCALE) -> Column:
    """A price as an exact decimal; sums of these are reproducible.

    Wide enough that its product with a quantity fits into 38 digits.
    """
    return _col(price).cast(f"decimal(27,{scale})")


def line_amount(price: Column | str, quantity: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Price times quantity as an exact decimal, with no tax or discount."""
    return money(price, scale) * _col(quantity)


def geo_point(lat: Column | str, lon: Column | str) -> Column:
    """A ``{lat, lon}`` point when both coordinates are present, else null."""
    la, lo = _col(lat), _col(lon)
    return F.when(
        la.isNotNull() & lo.isNotNull(), F.struct(la.alias("lat"), lo.alias("lon"))
    )


def usable_point(lat: Column | str, lon: Column | str) -> Column:
    """Both coordinates present and in range; (0, 0) is a valid point."""
    la, lo = _col(lat), _col(lon)
    return F.coalesce(
        la.between(-90.0, 90.0) & lo.between(-180.0, 180.0), F.lit(False)
    )


def has_recipient(email: Column | str) -> Column:
    """True when the address holds a character above U+0020.

    Null, empty and blank addresses (spaces, tabs, newlines, other control
    characters) are rejected; a no-break space counts as a character.
    """
    e = _col(email)
    return F.coalesce(e.rlike(r"[^\x00-\x20]"), F.lit(False))


def tokens(text: Column | str) -> Column:
    """Search tokens: maximal runs of letters and digits, lower-cased.

    No stemming and no stop words; repeats are kept in text order.
    """
    runs = F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)
    return F.transform(runs, lambda t: F.lower(t))


def days_ago(now: Column | str, days: Column | str | int) -> Column:
    """``now`` minus ``days`` days, rounded down to midnight UTC.

    Computed on epoch seconds, so the session time zone has no effect.
    """
    n = F.lit(days) if isinstance(days, int) else _col(days)
    secs = F.unix_seconds(_col(now)) - n.cast("long") * F.lit(86400)
    return F.timestamp_seconds(F.floor(secs / F.lit(86400)) * F.lit(86400))


def utc_timestamp(text: str) -> Column:
    """A timestamp literal; text without a zone is read as UTC, not session time."""
    moment = datetime.fromisoformat(text.strip())
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def distance_km(
    lat: Column | str, lon: Column | str, centre_lat: float | Column, centre_lon: float | Column
) -> Column:
    """Great-circle (haversine) distance in km; null when a coordinate is null."""
    la, lo = _col(lat), _col(lon)
    cla = centre_lat if isinstance(centre_lat, Column) else F.lit(float(centre_lat))
    clo = centre_lon if isinstance(centre_lon, Column) else F.lit(float(centre_lon))
    p1, p2 = F.radians(la), F.radians(cla)
    dp = F.radians(cla - la)
    dl = F.radians(clo - lo)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    d = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
    # least() skips a null argument, so guard nulls explicitly.
    return F.when(la.isNotNull() & lo.isNotNull() & cla.isNotNull() & clo.isNotNull(), d)


# Latitude at which the square web map ends.
MAP_EDGE_LATITUDE = 85.05112878


def map_tile(lat: Column | str, lon: Column | str, zoom: int) -> tuple[Column, Column]:
    """Column and row of the web map tile that holds a point at ``zoom``.

    Points nearer to a pole than the map reaches fall into its outermost row.
    """
    tiles = 2**zoom
    p = F.radians(F.greatest(F.lit(-MAP_EDGE_LATITUDE), F.least(F.lit(MAP_EDGE_LATITUDE), _col(lat))))
    x = (_col(lon) + 180) / 360 * tiles
    y = (1 - F.ln(F.tan(p) + 1 / F.cos(p)) / math.pi) / 2 * tiles
    return tuple(F.greatest(F.lit(0), F.least(F.lit(tiles - 1), F.floor(v))).cast("int") for v in (x, y))


def is_tombstone(columns: list[str] | None = None) -> Column:
    """True when every payload column of the message is null."""
    cols = PAYLOAD_COLUMNS if columns is None else columns
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols])


# Default texts of the reward message.
REWARD_SENDER = "rewards@example.com"
REWARD_SUBJECT = "A discount for your next order"
REWARD_BODY = "Your purchases have earned you %s%% off your next order.\nEnter the code %s at checkout to use it.\n"


def reward_message(
    discount: Column | str,
    coupon: Column | str,
    sender: str = REWARD_SENDER,
    subject: str = REWARD_SUBJECT,
    body_template: str = REWARD_BODY,
) -> tuple[Column, Column, Column]:
    """Sender, subject and body of the coupon mail.

    ``body_template`` is a ``format_string`` pattern taking the discount (as a
    whole number when it has no fraction) and the coupon code.
    """
    d = _col(discount)
    shown = F.when(d == F.floor(d), d.cast("long").cast("string")).otherwise(d.cast("string"))
    return (
        F.lit(sender),
        F.lit(subject),
        F.format_string(body_template, shown, _col(coupon)),
    )
