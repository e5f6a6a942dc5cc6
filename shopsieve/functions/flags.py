"""Text flags to booleans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopsieve.functions.text import strip_ws

# Words read as true and as false after strip and lower-case; the empty text is false.
TRUE_WORDS = ["1", "true", "yes", "y", "t"]
FALSE_WORDS = ["0", "false", "no", "n", "f", ""]


def normalize_flag(raw: Column, true_words=TRUE_WORDS, false_words=FALSE_WORDS) -> Column:
    """Lenient boolean: known words map to true/false, anything else (and NULL) to NULL."""
    t = F.lower(strip_ws(raw.cast("string")))
    return F.when(t.isin(list(true_words)), F.lit(True)).when(t.isin(list(false_words)), F.lit(False))


def flag_error(raw: Column) -> Column:
    """Strict-mode message for a flag that is not a known word."""
    return (
        F.when(raw.isNull(), F.lit("Unsupported type for boolean conversion: <class 'NoneType'>"))
        .when(
            normalize_flag(raw).isNull(),
            F.concat(F.lit("Invalid string for boolean conversion: '"), raw.cast("string"), F.lit("'")),
        )
    )
