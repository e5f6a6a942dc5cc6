"""Mixed free-text dates, day first, rendered as dd/MM/yyyy HH:mm.

Accepted forms (letters in any case, white space stripped at both ends):

1. ISO: yyyy-MM-dd, optionally 'T' or one space and HH:mm[:ss[.fraction]], then
   optionally 'Z' or a +HH:mm/-HH:mm offset. The offset is dropped without shifting
   the wall-clock time.
2. Numeric: d, M and y joined by '/' or '-', day first, month first when the second
   number exceeds 12; a two-digit year means 20yy; optionally one space and
   H:mm[:ss].
3. Named month: 'Month d, yyyy' or 'd Month yyyy', optionally preceded by words and
   followed by 'at h:mm am|pm' or 'at H:mm'.

Anything else, or a date that does not exist, gives NULL. Seconds are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsieve.functions.text import strip_ws

OUTPUT_PATTERN = "dd/MM/yyyy HH:mm"

# English month names in order; free text may shorten them to three letters.
MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

ISO_RE = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[t ](\d{2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?(?:z|[+-]\d{2}:\d{2})?)?$"
)
NUMERIC_RE = r"^(\d{1,2})[/-](\d{1,2})[/-](\d{4}|\d{2})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$"
MONTH_WORDS = "|".join(sorted({m for m in MONTHS} | {m[:3] for m in MONTHS} | {"sept"}, key=len, reverse=True))
_TIME_TAIL = r"(?: at (\d{1,2}):(\d{2})(?: ?(am|pm))?)?"
_MONTH_NAMES = "|".join(MONTHS)
MONTH_FIRST_RE = rf"^(?:\S+ )*?({_MONTH_NAMES}) (\d{{1,2}}), (\d{{4}}){_TIME_TAIL}$"
DAY_FIRST_RE = rf"^(?:\S+ )*?(\d{{1,2}}) ({_MONTH_NAMES}) (\d{{4}}){_TIME_TAIL}$"
# A date with a named month and a time has six words; one more can show that other words stand before it.
NAMED_WORDS = 7

# What a matched text becomes: a mark, then year, month, day, hour, minute, second and am or pm. With the numeric mark,
# month and day change places if the month exceeds 12.
_MARK, _NUMERIC_MARK = "\u0001", "\u0001n"
# Letters and marks of the forms without month names.
_NUMERIC_MARKS = "0123456789-/:.tz+ "


def month_number(name: Column) -> Column:
    """1 to 12 for a month's number or English name, of which the first three letters count."""
    place = F.instr(F.lit("".join(m[:3] for m in MONTHS)), F.left(name, F.lit(3)))
    return F.coalesce(name.try_cast("int"), ((place + 2) / 3).cast("int"))


def clean_text(raw: Column) -> Column:
    """The text the parser reads: stripped of white space at both ends and lower-cased."""
    return F.lower(strip_ws(raw.cast("string")))


def date_parts(s: Column) -> Column:
    """Parts of a cleaned text as an array, NULL when it has none of the accepted forms.

    The characters of the text tell which form it can have, so most texts meet one expression. Of texts with words only
    the last few can be a date, so a text of any length takes linear time.
    """
    named = F.substring_index(F.regexp_replace(s, r"\s++", " "), " ", -NAMED_WORDS)
    named = F.regexp_replace(named, MONTH_FIRST_RE, f"{_MARK},$3,$1,$2,$4,$5,,$6")
    named = F.regexp_replace(named, DAY_FIRST_RE, f"{_MARK},$3,$2,$1,$4,$5,,$6")
    found = (
        F.when(F.translate(s, _NUMERIC_MARKS, "") != "", named)
        .when(F.substring(s, 3, 1).between("0", "9") & F.substring(s, 2, 1).between("0", "9"),
              F.regexp_replace(s, ISO_RE, f"{_MARK},$1,$2,$3,$4,$5,$6,"))
        .otherwise(F.regexp_replace(s, NUMERIC_RE, f"{_NUMERIC_MARK},$3,$2,$1,$4,$5,$6,"))
    )
    return F.when(found.startswith(_MARK) & ~s.contains(_MARK), F.split(found, ","))


def parts_to_timestamp(p: Column) -> Column:
    """The timestamp_ntz of ``date_parts``, NULL when there is no such date or time. Seconds are dropped."""
    number = lambda i: F.get(p, F.lit(i)).try_cast("int")
    absent = lambda i: F.get(p, F.lit(i)) == ""
    year = number(1) + F.when(F.length(F.get(p, F.lit(1))) == 2, 2000).otherwise(0)
    month_first = (F.get(p, F.lit(0)) == _NUMERIC_MARK) & (number(2) > 12)
    month = F.when(month_first, number(3)).otherwise(month_number(F.get(p, F.lit(2))))
    day = F.when(month_first, number(2)).otherwise(number(3))
    afternoon = F.when(F.get(p, F.lit(7)) == "pm", 12).otherwise(0)
    hour = F.when(absent(4), 0).when(absent(7), number(4)).when(number(4).between(1, 12), number(4) % 12 + afternoon)
    minute = F.when(absent(5), 0).otherwise(number(5))
    second = F.when(absent(6) | (number(6) < 60), 0)
    return F.try_make_timestamp_ntz(year, month, day, hour, minute, second)


def parse_datetime(raw: Column) -> Column:
    """Parse free text into a timestamp_ntz (minute precision), NULL when no date can be read."""
    return F.get(F.transform(F.array(date_parts(clean_text(raw))), parts_to_timestamp), F.lit(0))


def with_normalized_datetimes(df: DataFrame, columns, keep_parsed: dict[str, str] | None = None) -> DataFrame:
    """Normalise the listed date columns that exist, in place.

    The parts of each date are staged as a column of their own, so that every text
    is matched once.
    ``keep_parsed`` maps a column to a name under which its timestamp is kept.
    """
    present = [c for c in columns if c in df.columns]
    if not present:
        return df
    keep_parsed = keep_parsed or {}
    staged = df.withColumns({f"__clean_{c}": clean_text(F.col(c)) for c in present})
    staged = staged.withColumns({f"__parts_{c}": date_parts(F.col(f"__clean_{c}")) for c in present})
    parsed = staged.withColumns({f"__ts_{c}": parts_to_timestamp(F.col(f"__parts_{c}")) for c in present})
    out = parsed.withColumns({c: F.date_format(F.col(f"__ts_{c}"), OUTPUT_PATTERN) for c in present})
    out = out.withColumnsRenamed({f"__ts_{c}": name for c, name in keep_parsed.items() if c in present})
    return out.drop(*[f"__{k}_{c}" for c in present for k in ("clean", "parts")], *[f"__ts_{c}" for c in present if c not in keep_parsed])


def normalize_datetime(raw: Column) -> Column:
    """Render a parsed free-text date as dd/MM/yyyy HH:mm, NULL when invalid."""
    return F.date_format(parse_datetime(raw), OUTPUT_PATTERN)


def datetime_error(raw: Column) -> Column:
    """Strict-mode message for a date that fails, else NULL."""
    return (
        F.when(raw.isNull() | (raw.cast("string") == ""), F.lit("Input must be a non-empty string."))
        .when(parse_datetime(raw).isNull(), F.lit("Invalid datetime or cannot parse."))
    )
