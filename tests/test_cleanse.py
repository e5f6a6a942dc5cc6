"""Entity cleanses on small built records with odd rows (null ids, repeats, empty variant lists)."""

from pyspark.sql import functions as F

from shopsieve.config import RunContext
from shopsieve.plans import cleanse as C
from shopsieve.sources.tables import SCHEMAS

F1 = "shops/a/failed/locations_2026-09-01T00-00-00.json"


def test_locations_reasons_and_ranking(spark):
    rows = [
        (F1, 0, 1, "A", "X", None, None, None, "05/03/2024", None),
        (F1, 1, 1, "A", "X", "XY", None, None, "bad", None),  # valid twin ranked after the null code
        (F1, 2, None, "B", "X", "XY", None, None, None, None),
        (F1, 3, None, "C", "X", "XY", None, None, None, None),
        (F1, 4, 2, None, "X", "XY", None, None, None, None),
        (F1, 5, 3, "", "", "", None, None, None, None),  # empty text passes
    ]
    df = spark.createDataFrame(rows, SCHEMAS["location_records"])
    got = {r.record_pos: r for r in C.cleanse_locations(df).collect()}
    assert got[0].reason == "Missing country_code"
    assert got[1].reason == "Duplicate location id"
    assert got[2].reason == got[3].reason == "Missing id"
    assert got[4].reason == "Missing name"
    assert got[5].reason is None
    assert got[0].created_at == "05/03/2024 00:00" and got[1].created_at is None


def test_products_explode_rank_and_outputs(spark):
    p = "shops/a/failed/products_2026-09-01T00-00-00.json"
    rows = [
        (p, 0, None, 7, "T", "active", None, None, "2024-03-05", None, None, [(70, "$1"), (71, "2")]),
        (p, 1, None, 7, "T", "active", None, None, "2024-03-01", None, None, [(72, "abc")]),
        (p, 2, None, 8, "U", "active", None, None, None, None, None, []),
        (p, 3, None, 9, None, "active", None, None, None, None, None, None),
        (p, 4, None, 10, "V", "active", None, None, None, None, None, [(None, "5")]),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["product_records"])
    labelled = C.cleanse_products(df)
    got = {(r.record_pos, r.variant_pos): r for r in labelled.collect()}
    assert set(got) == {(0, 0), (0, 1), (1, 0), (4, 0)}  # empty and null lists give no row
    assert got[(1, 0)].reason == "Invalid price"  # earliest created_at ranks first
    assert got[(0, 0)].reason == got[(0, 1)].reason == "Duplicate product id"
    assert got[(4, 0)].reason == "Missing variant id"
    assert got[(0, 0)].price == "82.5"
    run = RunContext(job_name="t")
    valid = C.valid_rows(labelled, C.PRODUCTS, run)
    assert valid.count() == 0
    bad = C.rejected_rows(labelled, C.PRODUCTS)
    assert bad.columns == ["source_path", "id", "title", "variant_id", "variant_price", "reason"]
    log = C.per_file_log(C.cleanse_products(df, keep_empty=True), C.PRODUCTS,
                         present=F.col("variant_pos").isNotNull()).first()
    assert (log.records_total, log.records_valid, log.records_invalid) == (4, 0, 4)
    assert sum(log.invalid_reasons_breakdown.values()) == 4


def test_flat_labels_and_invariants(spark):
    f = "shops/a/incoming/flat/products_2026-09-01T00-00-00.jsonl"
    rows = [
        (f, None, 1, "t", "$2", "05/03/2024", "A@B.com", "yes"),
        (f, None, 1, "t", "$2", "05/03/2024", "A@B.com", "yes"),  # exact repeat is kept
        (f, None, None, "t", "2", "05/03/2024", "a@b.com", "1"),
        (f, None, 2, "t", "-2", "05/03/2024", "a@b.com", "1"),
        (f, None, 3, "t", "2", "05/03/2024", "ab.com", "1"),
        (f, None, 4, "t", "2", "junk", "a@b.com", "maybe"),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["flat_records"])
    labelled = C.cleanse_flat_records(df)
    reasons = [r.reason for r in labelled.orderBy(F.col("product_id").asc_nulls_first()).collect()]
    assert sorted(reasons, key=str) == sorted(
        [None, None, "Missing product_id", "Invalid price", "Invalid email", "Invalid datetime"], key=str)
    run = RunContext()
    valid, bad = C.valid_rows(labelled, C.FLAT, run), C.rejected_rows(labelled, C.FLAT)
    assert valid.count() + bad.count() == df.count()
    row = valid.first()
    assert row.price == "165" and row.email == "a@b.com" and row.is_active is True
    assert bad.filter(F.col("reason") == "Invalid price").first().price == "-2"  # raw values quarantined
