"""The file gate: verdicts and routing for whole landed files.

Input is one row per listed file (path, size_bytes, modified_at, body). A body is parsed once, and its elements are
checked as they are read, so no verdict needs a shuffle or a limit on the size of values. Files are judged
independently: an unreadable file (NULL body) gets its own verdict and never affects another file.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsieve.functions.jsontext import JsonNumber, inspect_body, inspect_json, row_column
from shopsieve.functions.text import file_entity, last_segment, path_segment
from shopsieve.operators.jsonschema import compile_schema

# Entities that have a cleanse job, and the path words that name them (first match wins).
CLEANSED_ENTITIES = ["products", "locations", "custom_collections"]
PATH_WORDS = [("product", "products"), ("location", "locations"), ("custom_collections", "custom_collections")]

# Names what is wrong with an element, None if it is fine.
Problem = Callable[[Any], str | None]

MESSAGES = {
    "unreadable": "File could not be read",
    "malformed": "Body is not one well-formed JSON value",
    "not_a_list": "Top-level structure should be a list",
    "unknown_entity": "No schema for this entity",
}


def load_schemas(entity_schemas: DataFrame) -> dict[str, dict]:
    """Entity to parsed JSON Schema, latest version per entity. The table is small configuration."""
    latest = entity_schemas.groupBy("entity").agg(F.max_by("schema_json", "version").alias("schema_json"))
    return {r["entity"]: json.loads(r["schema_json"]) for r in latest.collect()}


def schema_problems(schemas: dict[str, dict]) -> dict[str, Problem]:
    """For each entity a check of its elements against its schema."""
    def problem(schema: dict) -> Problem:
        satisfied = compile_schema(schema)
        return lambda element: None if satisfied(element) else "schema"

    return {entity: problem(schema) for entity, schema in schemas.items()}


def classify_entity(path: Column) -> Column:
    """Entity from words in the lower-cased path, for dispatch to a cleanse."""
    p = F.lower(path)
    expr = None
    for word, entity in PATH_WORDS:
        expr = F.when(p.contains(word), F.lit(entity)) if expr is None else expr.when(p.contains(word), F.lit(entity))
    return expr


def with_names(files: DataFrame) -> DataFrame:
    """Add what a file's path says: shop, zone, file_name and entity."""
    return files.withColumns({
        "shop": path_segment(F.col("path"), 2),
        "zone": path_segment(F.col("path"), 3),
        "file_name": last_segment(F.col("path")),
        "entity": file_entity(F.col("path")),
    })


def with_file_info(files: DataFrame) -> DataFrame:
    """Add shop, zone, file_name, entity and what the body is (``info``)."""
    return with_names(files).withColumn("info", inspect_json(F.col("body")))


def not_marker(path: Column) -> Column:
    return ~path.endswith("/")


def is_array(info: Column) -> Column:
    return info.getField("wellformed") & (info.getField("kind") == "array")


def array_files(files: DataFrame) -> DataFrame:
    """Files whose body is a well-formed array."""
    return files.withColumn("info", inspect_json(F.col("body"))).filter(is_array(F.col("info"))).drop("info")


def judge_body(entity: str | None, body: str | None, problems: dict[str, Problem]) -> tuple[str | None, int | None, int | None, int | None]:
    """Reason code of a body (None if it passes), the lowest failing element, and the numbers of elements and of failing ones.

    What does not apply is None.
    """
    if body is None:
        return "unreadable", None, None, None
    find = problems.get(entity)
    wellformed, kind, size, found = inspect_body(body, lambda value, start, end: find(value) if find else None)
    if not wellformed:
        return "malformed", None, None, None
    if kind != "array":
        return "not_a_list", None, None, None
    if find is None:
        return "unknown_entity", None, size, None
    bad = [(problem, i) for i, problem in enumerate(found) if problem]
    return *(bad[0] if bad else (None, None)), size, len(bad)


def element_verdicts(entity: Column, body: Column, problems: dict[str, Problem]) -> Column:
    """Whether each element of a well-formed array passes the check of its entity, as an array of booleans."""
    def judge(name: str, text: str | None) -> list[bool] | None:
        return inspect_body(text, lambda value, start, end: problems[name](value) is None)[3]

    return row_column("array<boolean>", judge, entity, body)


def judge_files(files: DataFrame, problems: dict[str, Problem], zone: str = "incoming") -> DataFrame:
    """Verdict per file of one zone: entity, zone to route to, destination path, reason, bad index and message."""
    def judge(entity: str | None, body: str | None) -> dict[str, str | int | None]:
        return dict(zip(("reason_code", "bad_index"), judge_body(entity, body, problems)))

    df = with_names(files.filter(not_marker(F.col("path")) & (path_segment(F.col("path"), 3) == zone)))
    verdict = row_column("struct<reason_code: string, bad_index: int>", judge, "entity", "body")
    df = df.withColumn("verdict", verdict).select(*df.columns, "verdict.*")
    reason = F.col("reason_code")
    df = df.withColumn("zone", F.when(reason == "unreadable", zone).when(reason.isNull(), "processed").otherwise("failed"))
    messages = F.create_map(*[F.lit(x) for pair in MESSAGES.items() for x in pair])
    record = F.col("bad_index").cast("string")
    return df.withColumns({
        "dest_path": F.when(reason.isNull() | (reason != "unreadable"), F.replace(
            F.col("path"), F.lit(f"{zone}/"), F.concat(F.col("zone"), F.lit("/")))),
        "message": F.when(reason == "schema", F.concat(F.lit("Record "), record, F.lit(" does not match the schema of "), F.col("entity")))
        .when(reason == "no_price", F.concat(F.lit("The first variant has no price in record "), record))
        .otherwise(F.try_element_at(messages, reason)),
    })


def judge_incoming(files: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Verdicts on incoming files by the schemas of their entities."""
    return judge_files(files, schema_problems(schemas))


def triage_failed(files: DataFrame) -> DataFrame:
    """Second pass over the failed zone: malformed files go to failed-again, the rest are repairable."""
    df = with_file_info(files.filter(not_marker(F.col("path")) & (path_segment(F.col("path"), 3) == "failed")))
    outcome = (
        F.when(F.col("body").isNull(), F.lit("unreadable"))
        .when(~F.col("info").getField("wellformed"), F.lit("failed-again"))
        .otherwise(F.lit("repairable"))
    )
    df = df.withColumn("outcome", outcome)
    return df.withColumns({
        "dest_path": F.when(
            F.col("outcome") == "failed-again", F.replace(F.col("path"), F.lit("failed/"), F.lit("failed-again/"))
        ),
        "cleansable": (F.col("outcome") == "repairable") & F.coalesce(F.col("entity").isin(CLEANSED_ENTITIES), F.lit(False)),
    })


def first_variant(product: Any) -> dict | None:
    """The first variant of a landed product if it is an object with a price, else None."""
    variants = product.get("variants") if isinstance(product, dict) else None
    first = variants[0] if isinstance(variants, list) and variants else None
    return first if isinstance(first, dict) and "price" in first else None


def flat_form(product: dict) -> dict[str, Any]:
    """A landed product, which has a first variant, in the shape of flat records. Keys present with null stay null."""
    key = product.get("id")
    return {
        "product_id": key,
        "title": product.get("title", "Untitled"),
        "created_at": product.get("created_at", ""),
        "is_active": product.get("status", "inactive"),
        "price": first_variant(product)["price"],
        "email": None if key is None else f"product_{key if isinstance(key, JsonNumber) else json.dumps(key)}@example.com",
    }


def flat_problem(flat_schema: dict) -> Problem:
    """A check of landed products by the schema of their flat form."""
    satisfied = compile_schema(flat_schema)

    def problem(product: Any) -> str | None:
        if first_variant(product) is None:
            return "no_price"
        return None if satisfied(flat_form(product)) else "schema"

    return problem


def judge_flattened_products(files: DataFrame, flat_schema: dict) -> DataFrame:
    """Verdicts on readable incoming product files by their flattened records."""
    products = files.filter((file_entity(F.col("path")) == "products") & F.col("body").isNotNull())
    return judge_files(products, {"products": flat_problem(flat_schema)})
