"""Entity cleanses: normalise, rank repeats within a file, label, split, stamp and report.

Each entity is described by an ``EntitySpec``; ``label`` turns a record frame into
the labelled frame (one row per record or variant, ``reason`` NULL when valid).
All files of an entity are processed in one plan; the source path is part of the
duplicate key, so ranking stays within a file and needs one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsieve.config import RunContext
from shopsieve.functions.datetimes import with_normalized_datetimes
from shopsieve.functions.emails import normalize_email
from shopsieve.functions.flags import normalize_flag
from shopsieve.functions.prices import with_price
from shopsieve.functions.text import strip_ws
from shopsieve.operators.reshape import explode_variants, flatten_products, require_columns
from shopsieve.operators.rules import first_failure_reason, rank_within_file

# Audit value stamped on valid rows by the cleanses.
BATCH_USER = "batch_user"
# Run-time formats: entity jobs stamp day-first minutes, the flat job ISO-like seconds.
ENTITY_STAMP = "%d/%m/%Y %H:%M"
FLAT_STAMP = "%Y-%m-%d %H:%M:%S"


@dataclass(frozen=True)
class EntitySpec:
    """What one entity's cleanse does."""

    entity: str  # name in reports and output folders
    log_entity: str  # entity label in the per-file run log
    reasons: Sequence[str]  # every label, in rule order
    reject_columns: Sequence[tuple[str, str]]  # (output name, source column) kept for rejected rows
    labeller: Callable[[DataFrame], DataFrame] = field(repr=False)
    valid_drop: Sequence[str] = ()  # helper columns never written with valid rows
    stamp_format: str = ENTITY_STAMP
    per_file_log: bool = True


def _label_products(records: DataFrame, keep_empty: bool = False) -> DataFrame:
    require_columns(records, ["variants"], "product records")
    df = explode_variants(records, keep_empty=keep_empty)
    df = with_price(df, "variant_price", "p", outputs=("amount", "fixed"))
    df = with_normalized_datetimes(df, ["created_at", "updated_at", "published_at"], {"created_at": "created_ts"})
    # Repeats of an id within one file: earliest creation first, then position in the file.
    order = [F.col("created_ts").asc_nulls_first(), F.col("record_pos"), F.col("variant_pos")]
    df = df.withColumn("row_num", rank_within_file("id", order))
    reason = first_failure_reason([
        ("Missing id", F.col("id").isNull()),
        ("Missing title", F.col("title").isNull()),
        ("Missing variant id", F.col("variant_id").isNull()),
        ("Invalid price", F.col("p_amount").isNull()),
        ("Duplicate product id", F.col("row_num") > 1),
    ])
    return df.withColumn("reason", reason).withColumnRenamed("p_fixed", "price").drop(
        "p_amount", "created_ts", "variant_price"
    )


def _label_locations(records: DataFrame) -> DataFrame:
    df = with_normalized_datetimes(records, ["created_at", "updated_at"])
    order = [F.col("country_code").asc_nulls_first(), F.col("record_pos")]
    df = df.withColumn("row_num", rank_within_file("id", order))
    reason = first_failure_reason([
        ("Missing id", F.col("id").isNull()),
        ("Missing name", F.col("name").isNull()),
        ("Missing country", F.col("country").isNull()),
        ("Missing country_code", F.col("country_code").isNull()),
        ("Duplicate location id", F.col("row_num") > 1),
    ])
    return df.withColumn("reason", reason)


def _label_collections(records: DataFrame) -> DataFrame:
    df = with_normalized_datetimes(records, ["updated_at", "published_at"])
    order = [F.col("title").asc_nulls_first(), F.col("record_pos")]
    df = df.withColumn("row_num", rank_within_file("id", order))
    # The reason text keeps the wording downstream consumers already match on.
    reason = first_failure_reason([
        ("Missing id", F.col("id").isNull()),
        ("Missing title", F.col("title").isNull()),
        ("Missing handle", F.col("handle").isNull()),
        ("Missing published_scope", F.col("published_scope").isNull()),
        ("Duplicate customer id", F.col("row_num") > 1),
    ])
    return df.withColumn("reason", reason)


def label_flat(df: DataFrame, key: str = "product_id") -> DataFrame:
    """Clean price, date, e-mail and flag of flat records and label each row. No duplicate check."""
    df = with_price(df.withColumnRenamed("price", "raw_price"), "raw_price", "p", outputs=("amount", "significant"))
    df = df.withColumnsRenamed({"created_at": "raw_created_at", "email": "raw_email", "is_active": "raw_is_active"})
    df = df.withColumn("created_at", F.col("raw_created_at"))
    df = with_normalized_datetimes(df, ["created_at"])
    df = df.withColumns({
        "price": F.col("p_significant"),
        "email": normalize_email(F.col("raw_email")),
        "is_active": normalize_flag(F.col("raw_is_active")),
    })
    reason = first_failure_reason([
        (f"Missing {key}", F.col(key).isNull()),
        ("Invalid price", F.col("p_amount").isNull()),
        ("Invalid email", F.col("email").isNull()),
        ("Invalid datetime", F.col("created_at").isNull()),
    ])
    return df.withColumn("reason", reason).drop("p_amount", "p_significant")


def _label_customers(records: DataFrame) -> DataFrame:
    """Clean e-mail and date of customer records and label each row; a bad date rejects nothing."""
    df = records.withColumnRenamed("email", "raw_email").withColumn("email", normalize_email(F.col("raw_email")))
    df = with_normalized_datetimes(df, ["created_at"]).withColumn("row_num", rank_within_file("id", [F.col("record_pos")]))
    return df.withColumn("reason", first_failure_reason([
        ("Missing id", F.col("id").isNull()),
        ("Invalid email", F.col("email").isNull()),
        ("Duplicate customer id", F.col("row_num") > 1),
    ]))


def _label_orders(records: DataFrame) -> DataFrame:
    """Clean total, e-mail and date of order records and label each row.

    A total is in dollars when its text or its currency says so; a mark put before the text makes the price parser
    convert it once. Currencies other than USD and INR are invalid.
    """
    text, currency = strip_ws(F.col("total_price")), F.col("currency")
    priced = F.when(currency == "USD", F.concat(F.lit("usd "), text)).when(currency.isNull() | (currency == "INR"), text)
    df = with_price(records.withColumn("priced", priced), "priced", "p", outputs=("amount", "fixed")).drop("priced")
    df = df.withColumnsRenamed({"p_fixed": "total_inr", "email": "raw_email"}).withColumn("email", normalize_email(F.col("raw_email")))
    df = with_normalized_datetimes(df, ["created_at"]).withColumn("row_num", rank_within_file("id", [F.col("record_pos")]))
    return df.withColumn("reason", first_failure_reason([
        ("Missing id", F.col("id").isNull()),
        ("Invalid price", F.col("p_amount").isNull()),
        ("Duplicate order id", F.col("row_num") > 1),
    ])).drop("p_amount")


PRODUCTS = EntitySpec(
    entity="products",
    log_entity="product",
    reasons=("Missing id", "Missing title", "Missing variant id", "Invalid price", "Duplicate product id"),
    reject_columns=(("source_path", "source_path"), ("id", "id"), ("title", "title"),
                    ("variant_id", "variant_id"), ("variant_price", "price")),
    labeller=_label_products,
    valid_drop=("record_pos", "variant_pos", "landed_at", "row_num", "reason"),
)
LOCATIONS = EntitySpec(
    entity="locations",
    log_entity="location",
    reasons=("Missing id", "Missing name", "Missing country", "Missing country_code", "Duplicate location id"),
    reject_columns=tuple((c, c) for c in ("source_path", "id", "name", "country", "country_code")),
    labeller=_label_locations,
    valid_drop=("row_num", "reason"),
)
COLLECTIONS = EntitySpec(
    entity="custom_collections",
    log_entity="custom_collections",
    reasons=("Missing id", "Missing title", "Missing handle", "Missing published_scope", "Duplicate customer id"),
    reject_columns=tuple((c, c) for c in ("source_path", "id", "title", "handle", "published_scope")),
    labeller=_label_collections,
    valid_drop=("row_num", "reason"),
)
FLAT = EntitySpec(
    entity="flat_records",
    log_entity="flat_records",
    reasons=("Missing product_id", "Invalid price", "Invalid email", "Invalid datetime"),
    reject_columns=(("source_path", "source_path"), ("product_id", "product_id"), ("price", "raw_price"),
                    ("email", "raw_email"), ("created_at", "raw_created_at")),
    labeller=label_flat,
    valid_drop=("raw_price", "raw_created_at", "raw_email", "raw_is_active", "reason"),
    stamp_format=FLAT_STAMP,
    per_file_log=False,
)
FLATTENED = replace(
    FLAT, entity="flattened_products", log_entity="flattened_products", labeller=lambda df: label_flat(flatten_products(df)))
CUSTOMERS = EntitySpec(
    entity="customers",
    log_entity="customer",
    reasons=("Missing id", "Invalid email", "Duplicate customer id"),
    reject_columns=(("source_path", "source_path"), ("id", "id"), ("email", "raw_email")),
    labeller=_label_customers,
    valid_drop=("record_pos", "raw_email", "row_num", "reason"),
)
ORDERS = EntitySpec(
    entity="orders",
    log_entity="order",
    reasons=("Missing id", "Invalid price", "Duplicate order id"),
    reject_columns=tuple((c, c) for c in ("source_path", "id", "total_price", "currency")),
    labeller=_label_orders,
    valid_drop=("record_pos", "raw_email", "total_price", "currency", "row_num", "reason"),
)
SPECS = {s.entity: s for s in (PRODUCTS, LOCATIONS, COLLECTIONS, FLAT)}


def cleanse_products(records: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Labelled product variant rows: one row per variant, ``price`` cleaned (6 decimals)."""
    return _label_products(records, keep_empty=keep_empty)


def cleanse_locations(records: DataFrame) -> DataFrame:
    return _label_locations(records)


def cleanse_collections(records: DataFrame) -> DataFrame:
    return _label_collections(records)


def cleanse_flat_records(records: DataFrame) -> DataFrame:
    return label_flat(records)


def cleanse_flattened_products(records: DataFrame) -> DataFrame:
    """Flatten nested products and cleanse them as flat records."""
    return label_flat(flatten_products(records))


def valid_rows(labelled: DataFrame, spec: EntitySpec, run: RunContext) -> DataFrame:
    """Valid rows as written: helper columns dropped, audit columns stamped with the run."""
    out = labelled.filter(F.col("reason").isNull())
    out = out.drop(*[c for c in spec.valid_drop if c in out.columns and c != "source_path"])
    return out.withColumns({"created_by": F.lit(run.user), "updated_at": F.lit(run.fmt(spec.stamp_format))})


def rejected_rows(labelled: DataFrame, spec: EntitySpec) -> DataFrame:
    """Rejected rows as written: identifying columns and the reason."""
    cols = [F.col(src).alias(out) for out, src in spec.reject_columns if src in labelled.columns]
    return labelled.filter(F.col("reason").isNotNull()).select(*cols, "reason")


def per_file_log(labelled: DataFrame, spec: EntitySpec, present: Column | None = None) -> DataFrame:
    """One log row per source file: counts and a reason-to-count map, in a single aggregation.

    ``present`` marks rows that count (products keep files with no variant rows by
    passing an outer-exploded frame and a presence flag).
    """
    present = F.lit(True) if present is None else present
    df = labelled.withColumn("_present", present)
    counts = [F.count_if(F.col("_present") & (F.col("reason") == r)).alias(f"_n{i}") for i, r in enumerate(spec.reasons)]
    agg = df.groupBy("source_path").agg(
        F.count_if(F.col("_present")).alias("records_total"),
        F.count_if(F.col("_present") & F.col("reason").isNull()).alias("records_valid"),
        *counts,
    )
    pairs = F.map_from_arrays(
        F.array(*[F.lit(r) for r in spec.reasons]), F.array(*[F.col(f"_n{i}") for i in range(len(spec.reasons))])
    )
    return agg.select(
        "source_path",
        F.lit(spec.log_entity).alias("entity"),
        F.col("records_total").cast("bigint"),
        F.col("records_valid").cast("bigint"),
        (F.col("records_total") - F.col("records_valid")).cast("bigint").alias("records_invalid"),
        F.map_filter(pairs, lambda k, v: v > 0).cast("map<string,bigint>").alias("invalid_reasons_breakdown"),
    )
