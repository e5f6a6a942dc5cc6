"""Free-text prices to rupee amounts.

The amount is parsed into an exact decimal (never a binary float), so 'nan',
'inf' and '1_000' are rejected, '-0' is zero and rounding is half-up on the
exact value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsieve.functions.text import strip_ws

# Fixed US-dollar to rupee rate applied to prices quoted in dollars.
DEFAULT_USD_RATE = "82.5"

# Currency marks and separators removed from the lower-cased text, in this order, everywhere.
PRICE_REMOVALS = ["₹", "rs.", "rs", "$", "usd", ",", " "]

# A plain decimal: optional sign, digits with at most one point, optional exponent.
PLAIN_DECIMAL_RE = r"^[+-]?(\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?\z"

# Amounts at or above this value (after conversion) are rejected.
PRICE_LIMIT = "1e15"

_AMOUNT_TYPE = "decimal(38,18)"


@dataclass(frozen=True)
class PriceParts:
    """The pieces of one parsed price, each a Column."""

    is_usd: Column
    cleaned: Column
    amount: Column  # exact rupee amount, NULL when invalid
    negative: Column
    fixed: Column  # rounded to 6 decimals, trailing zeros removed
    significant: Column  # 10 significant digits, trailing zeros removed


def _strip_zeros(s: Column) -> Column:
    return F.regexp_replace(s, r"(?:\.0*|(\.\d*?[1-9])0+)$", "$1")


def _rounded(amount: Column, scale: int) -> Column:
    return F.round(amount, scale).cast(f"decimal(38,{scale})").cast("string")


def format_fixed(amount: Column) -> Column:
    """Render to 6 decimals, half up, and drop trailing zeros and the point ('0' for zero)."""
    return _strip_zeros(_rounded(amount, 6))


def format_significant(amount: Column) -> Column:
    """Render to 10 significant digits, half up; below 1e-4 and from 1e10 use the fixed form ('0' for zero).

    A value in [10^(k-1), 10^k) keeps 10-k decimals; round() needs a literal scale, hence one branch per k.
    """
    rendered = F.when(amount < F.lit("0.0001").cast(_AMOUNT_TYPE), _rounded(amount, 6))
    for k in range(-3, 11):
        rendered = rendered.when(amount < F.lit(f"1e{k}").cast(_AMOUNT_TYPE), _rounded(amount, 10 - k))
    return _strip_zeros(rendered.otherwise(_rounded(amount, 6)))


def parse_price(raw: Column, usd_rate: str = DEFAULT_USD_RATE) -> PriceParts:
    """Parse a free-text price into its parts.

    Strip and lower-case; dollars when the text starts with '$' or contains 'usd';
    remove currency marks and separators; the rest must be a plain non-negative
    decimal below 1e15 after conversion. The rendered forms repeat the amount
    expression, so table code should stage the amount first (see ``with_price``).
    """
    text = F.lower(strip_ws(raw.cast("string")))
    is_usd = text.startswith("$") | text.contains("usd")
    cleaned = text
    for token in PRICE_REMOVALS:
        cleaned = F.replace(cleaned, F.lit(token), F.lit(""))
    plain = F.regexp_like(cleaned, F.lit(PLAIN_DECIMAL_RE))
    value = F.when(plain, cleaned.try_cast(_AMOUNT_TYPE))
    negative = plain & cleaned.startswith("-") & F.regexp_like(cleaned, F.lit(r"^-[0.]*[1-9]"))
    rate = F.lit(usd_rate).cast("decimal(9,4)")
    # Dollar amounts of 1e14 or more become NULL, which is right because they exceed the limit once converted.
    converted = F.when(is_usd, value.try_cast("decimal(32,18)") * rate).otherwise(value)
    amount = F.when(
        plain & ~negative & converted.isNotNull() & (converted < F.lit(PRICE_LIMIT).cast("decimal(38,2)")),
        F.abs(converted).cast(_AMOUNT_TYPE),
    )
    return PriceParts(
        is_usd=is_usd,
        cleaned=cleaned,
        amount=amount,
        negative=negative,
        fixed=format_fixed(amount),
        significant=format_significant(amount),
    )


def price_message(cleaned: Column, negative: Column, amount: Column, raw: Column) -> Column:
    """Strict-mode message for a price that fails, else NULL."""
    text = F.coalesce(raw.cast("string"), F.lit("None"))
    return (
        F.when(amount.isNotNull(), F.lit(None).cast("string"))
        .when(cleaned.isNotNull() & (cleaned == ""), F.lit("Empty price after cleaning."))
        .when(negative, F.lit("Price cannot be negative."))
        .otherwise(F.concat(F.lit("Cannot convert price to float: '"), text, F.lit("'")))
    )


def with_price(df: DataFrame, src: str, prefix: str, usd_rate: str = DEFAULT_USD_RATE,
               outputs: tuple[str, ...] = ("is_usd", "amount", "fixed", "significant")) -> DataFrame:
    """Add ``<prefix>_<part>`` columns for the price in column ``src``.

    Two projections: the first parses the text once into an exact amount, the
    second renders from that column, so the generated code stays small.
    """
    p = parse_price(F.col(src), usd_rate)
    tmp = {f"{prefix}_is_usd": p.is_usd, f"{prefix}_amount": p.amount}
    if "message" in outputs:
        tmp[f"{prefix}_cleaned"] = p.cleaned
        tmp[f"{prefix}_negative"] = p.negative
    staged = df.withColumns(tmp)
    amount = F.col(f"{prefix}_amount")
    out = {}
    if "fixed" in outputs:
        out[f"{prefix}_fixed"] = format_fixed(amount)
    if "significant" in outputs:
        out[f"{prefix}_significant"] = format_significant(amount)
    if "message" in outputs:
        out[f"{prefix}_message"] = price_message(
            F.col(f"{prefix}_cleaned"), F.col(f"{prefix}_negative"), amount, F.col(src)
        )
    staged = staged.withColumns(out)
    drop = [f"{prefix}_{k}" for k in ("is_usd", "amount", "cleaned", "negative") if k not in outputs]
    return staged.drop(*[c for c in drop if c in staged.columns])
