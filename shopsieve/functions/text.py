"""Text helpers shared by the cleaners.

Spark's ``trim`` removes only the space character, while the cleaning rules strip
every Unicode white-space character at both ends (as Python's ``str.strip`` does),
so stripping is a regular expression here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the ASCII separators U+001C..U+001F that str.strip() also removes.
_WS = r"[\s\x{1c}-\x{1f}]"
# The look-behind keeps inner white space from being tried at every place, so that long texts take linear time.
_STRIP_RE = rf"(?U)^{_WS}++|(?<!{_WS}){_WS}++\z"

# Text that counts as "no value" under the null-like rule, after strip and lower-case.
NULL_LIKE_WORDS = ["", "none", "null", "nan"]

# File names carry their snapshot time as yyyy-MM-ddTHH-mm-ss.
SNAPSHOT_RE = r"(\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2})"


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(c, _STRIP_RE, "")


def is_null_like(c: Column) -> Column:
    """True for NULL, or text that is empty, 'none', 'null' or 'nan' after strip and lower-case."""
    return c.isNull() | F.lower(strip_ws(c.cast("string"))).isin(NULL_LIKE_WORDS)


def path_segment(path: Column, n: int) -> Column:
    """The n-th '/'-separated segment of a path, 1-based; NULL when absent."""
    return F.get(F.split(path, "/"), n - 1)


def last_segment(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def snapshot_time(path: Column) -> Column:
    """The yyyy-MM-ddTHH-mm-ss time in the last path segment, as timestamp_ntz; NULL without one."""
    raw = F.regexp_extract(last_segment(path), SNAPSHOT_RE, 1)
    return F.regexp_replace(raw, r"T(\d{2})-(\d{2})-", "T$1:$2:").try_cast("timestamp_ntz")


def file_entity(path: Column) -> Column:
    """Entity named by a file: the lower-cased last segment up to the '_' before its snapshot time."""
    name = F.lower(last_segment(path))
    ent = F.regexp_extract(name, r"^(.*)_\d{4}-\d{2}-\d{2}t\d{2}-\d{2}-\d{2}", 1)
    return F.when(F.regexp_like(name, F.lit(r"^.*_\d{4}-\d{2}-\d{2}t\d{2}-\d{2}-\d{2}")), ent)
