"""Drains of arriving files: batches limited by bytes, and outputs made from the stored rows of the first one."""

import json
from pathlib import Path

from pyspark.sql import functions as F

from shopsieve.config import RunContext
from shopsieve.sources.files import write_lines
from shopsieve.streaming import drain


def test_small_files_share_a_batch(spark, scratch):
    Path(scratch, "feed").mkdir()
    seen = []

    def outputs(batch, batch_id):
        seen.append(batch_id)
        return {"all": batch.withColumn("key", F.expr("uuid()")), "again": lambda stored: stored.select("key")}

    def run():
        source = drain.file_stream(spark, f"{scratch}/feed", "n int", max_bytes_per_trigger=1 << 20)
        drain.run_drain(spark, source, f"{scratch}/out", f"{scratch}/progress", outputs)
        return [{r.key for r in drain.read_output(spark, f"{scratch}/out", name).collect()} for name in ("all", "again")]

    for i in range(30):
        Path(scratch, f"feed/{i}.json").write_text(json.dumps({"n": i}))
    rows, again = run()
    assert len(rows) == 30 and rows == again and seen == [0]
    Path(scratch, "feed/late.json").write_text(json.dumps({"n": 30}))
    rows, again = run()
    assert len(rows) == 31 and rows == again and seen == [0, 1]
    assert run() == [rows, rows] and seen == [0, 1]


def test_product_files_without_variants_are_logged(spark, scratch):
    Path(scratch, "feed").mkdir()
    for name, variants in (("a", [{"id": 1, "price": "5"}, {"id": 2, "price": "x"}]), ("b", [])):
        record = {"source_path": name, "record_pos": 0, "id": 1, "title": "Lamp", "variants": variants}
        Path(scratch, f"feed/{name}.json").write_text(json.dumps(record))
    source = drain.file_stream(spark, f"{scratch}/feed", drain.PRODUCT_FEED_SCHEMA)
    drain.run_drain(spark, source, f"{scratch}/out", f"{scratch}/progress", drain.product_outputs(RunContext()))
    log = drain.read_output(spark, f"{scratch}/out", "logs").collect()
    assert {r.source_path: (r.records_total, r.records_valid, r.invalid_reasons_breakdown) for r in log} == {
        "a": (2, 1, {"Invalid price": 1}), "b": (0, 0, {})}


def test_a_feed_of_many_files_lies_in_one_folder(spark, scratch):
    rows = spark.createDataFrame([(f"f{i % 40:02}.json", i, json.dumps({"n": i})) for i in range(200)], "path string, n int, record string")
    rows = rows.repartition("path").sortWithinPartitions("path", "n").select("path", "record")
    assert write_lines(rows, f"{scratch}/feed").count() == 40
    files = sorted(Path(scratch, "feed").iterdir())
    assert len(files) == 40 and [json.loads(x)["n"] for x in files[3].read_text().splitlines()] == [3, 43, 83, 123, 163]
    drain.run_drain(spark, drain.file_stream(spark, f"{scratch}/feed", "n int"), f"{scratch}/out", f"{scratch}/progress", lambda batch, i: {"all": batch})
    assert sorted(r.n for r in drain.read_output(spark, f"{scratch}/out", "all").collect()) == list(range(200))


def test_batches_keep_generated_methods_short(spark, scratch):
    Path(scratch, "feed").mkdir()
    Path(scratch, "feed/a.json").write_text(json.dumps({"n": 1}))
    name, seen = "spark.sql.codegen.hugeMethodLimit", []
    before = spark.conf.get(name)

    def outputs(batch, batch_id):
        seen.append(int(batch.sparkSession.conf.get(name)))
        return {"all": batch}

    drain.run_drain(spark, drain.file_stream(spark, f"{scratch}/feed", "n int"), f"{scratch}/out", f"{scratch}/progress", outputs)
    assert seen == [drain.JIT_METHOD_BYTES] and spark.conf.get(name) == before
