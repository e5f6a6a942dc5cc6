"""E-mail cleaning: strip, drop inner spaces, lower-case, keep only well-shaped addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopsieve.functions.text import strip_ws

# Address shape an e-mail must wholly match after cleaning.
EMAIL_RE = r"^[a-z0-9._%+-]+@[a-z0-9.-]+[.][a-z]{2,}$"


def clean_email_text(raw: Column) -> Column:
    return F.lower(F.replace(strip_ws(raw.cast("string")), F.lit(" "), F.lit("")))


def normalize_email(raw: Column) -> Column:
    """Cleaned address when it matches the address pattern, else NULL."""
    cleaned = clean_email_text(raw)
    return F.when(F.regexp_like(cleaned, F.lit(EMAIL_RE)), cleaned)


def email_error(raw: Column) -> Column:
    return F.when(normalize_email(raw).isNull(), F.lit("Invalid email format."))
