"""Column-level cleaners and parsers, built from native Spark expressions."""

from shopsieve.functions.text import strip_ws, is_null_like, path_segment, last_segment, snapshot_time
from shopsieve.functions.prices import parse_price, PriceParts
from shopsieve.functions.datetimes import parse_datetime, normalize_datetime
from shopsieve.functions.emails import normalize_email
from shopsieve.functions.flags import normalize_flag

__all__ = [
    "strip_ws",
    "is_null_like",
    "path_segment",
    "last_segment",
    "snapshot_time",
    "parse_price",
    "PriceParts",
    "parse_datetime",
    "normalize_datetime",
    "normalize_email",
    "normalize_flag",
]
