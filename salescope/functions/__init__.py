"""Column expressions used by the jobs; all are native Spark expressions."""

from salescope.functions.columns import (
    EARTH_RADIUS_KM,
    days_ago,
    distance_km,
    epoch_millis,
    has_recipient,
    is_finite,
    is_tombstone,
    geo_point,
    line_amount,
    map_tile,
    mask_card,
    money,
    reward_message,
    to_text,
    tokens,
    usable_point,
    utc_date,
    utc_timestamp,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "days_ago",
    "distance_km",
    "epoch_millis",
    "has_recipient",
    "is_finite",
    "is_tombstone",
    "geo_point",
    "line_amount",
    "map_tile",
    "mask_card",
    "money",
    "reward_message",
    "to_text",
    "tokens",
    "usable_point",
    "utc_date",
    "utc_timestamp",
]
