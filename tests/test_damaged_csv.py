"""Deliveries with damaged records: every good record is kept, the others are set aside.  All
records are made up."""

from pyspark.sql import types as T

from lendwise.sources.damaged_csv import take_in
from tests.support import assert_same_rows

SCHEMA = T.StructType([T.StructField("Loan_ID", T.StringType()), T.StructField("Gender", T.StringType()),
                       T.StructField("Income", T.IntegerType()), T.StructField("Area", T.StringType())])
GOOD = {"L1,Male,5,Urban": ("L1", "Male", 5, "Urban"), "L2,,,": ("L2", None, None, None), "L3, male ,-7,Ur ban": ("L3", " male ", -7, "Ur ban"),
        'L4,"a,""b""",+8,""': ("L4", 'a,"b"', 8, ""), "L5,3+,007,é": ("L5", "3+", 7, "é")}
DAMAGED = {"B1,Male": "too_few_fields", "B2": "too_few_fields", "B3,Male,5,Urban,more": "too_many_fields", "B4,Male,5,Urban,": "too_many_fields",
           "B5,Male,five,Urban": "bad_number", "B6,Male,5.5,Urban": "bad_number", "B7,Male,99999999999,Urban": "bad_number",
           "B8,Male, 5,Urban": "bad_number", 'B9,"Male,5,Urban': "open_quote", 'B10,"Male"x,5,Urban': "open_quote"}


def test_good_and_damaged_records_make_up_the_files(spark, tmp_path):
    folder, out = tmp_path / "in + out", str(tmp_path / "tables")
    (folder / "2025-01").mkdir(parents=True)
    header = ",".join(SCHEMA.fieldNames())
    lines = [*GOOD, *DAMAGED]
    (folder / "2025-01" / "a.csv").write_text("\n".join([header, *lines[::2]]) + "\n", encoding="utf-8")
    (folder / "2025-01" / "b.csv").write_text(header + "\n", encoding="utf-8")
    (folder / "2025-02.csv").write_text("\r\n".join([header, *lines[1::2], ""]), encoding="utf-8")
    records = take_in(spark, str(folder), out, SCHEMA)
    month = {line: ("2025-01", "2025-02")[i % 2] for i, line in enumerate(lines)}
    assert_same_rows(spark.read.parquet(f"{out}/good").collect(), [(month[line], *values) for line, values in GOOD.items()])
    assert_same_rows(spark.read.parquet(f"{out}/quarantine").collect(),
                     [(month[line], line.split(",")[0], reason, line) for line, reason in DAMAGED.items()])
    counts = {m: [line for line in lines if month[line] == m] for m in ("2025-01", "2025-02")}
    assert_same_rows(spark.read.parquet(f"{out}/report").collect(),
                     [(m, len(own), sum(line in GOOD for line in own), sum(line in DAMAGED for line in own)) for m, own in counts.items()])
    assert records.count() == len(lines)
