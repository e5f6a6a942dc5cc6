"""CSV text round trip: values with commas, quotes and padding survive; tokens read back as NULL."""

from pathlib import Path

from shopsieve.plans import csvjobs
from shopsieve.sources.csvtext import read_csv_text, write_csv_text
from shopsieve.sources.tables import SCHEMAS


def test_round_trip(spark, scratch):
    rows = [("r1", "a,b", '  say "hi"  ', None), ("r2", "NaN", "   ", "plain"), ("r3", "x", "y", "z")]
    df = spark.createDataFrame(rows, "k string, a string, b string, c string")
    out = f"{scratch}/csv"
    write_csv_text(df, out)
    back = {r.k: r for r in read_csv_text(spark, out).collect()}
    assert back["r1"].a == "a,b" and back["r1"].b == '  say "hi"  ' and back["r1"].c is None
    assert back["r2"].a is None and back["r2"].b == "   "
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines[0] == "k,a,b,c"
    assert 'r1,"a,b","  say ""hi""  ",' in lines


def test_audited_rows_are_written_by_every_partition(spark, scratch):
    rows = [(f"r{i}", None, None, None, "1") for i in range(4)]
    spark.createDataFrame(rows, SCHEMAS["audit_rows"]).repartition(2).write.parquet(f"{scratch}/audit_rows.parquet")
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", str(1 << 30))
    try:
        for job in (csvjobs.audit_backfill, csvjobs.audit_force):
            out = f"{scratch}/{job.__name__}"
            job(spark, scratch, out_dir=out)
            files = list(Path(out).glob("*.csv"))
            assert len(files) == 2 and len({f.read_text().splitlines()[0] for f in files}) == 1
            assert sum(len(f.read_text().splitlines()) - 1 for f in files) == 4
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)
