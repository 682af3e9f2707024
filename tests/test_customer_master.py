import pytest
from pyspark.sql import functions as F

from cartwheel.plans import customer_master as P
from cartwheel.session import scratch_path
from cartwheel.sources import csv_ingest as C
from oracle import assert_same

CASES = [
    (P.run_csv_load_as_text, P.CSV_LOAD_AS_TEXT_SQL),
    (P.run_blank_to_null, P.BLANK_TO_NULL_SQL),
    (P.run_retype_columns, P.RETYPE_COLUMNS_SQL),
    (P.run_blank_profile, P.BLANK_PROFILE_SQL),
    (P.run_load_reconcile, P.LOAD_RECONCILE_SQL),
    (P.run_customer_csv_import, P.CUSTOMER_CSV_IMPORT_SQL),
    (P.run_customer_master_upsert, P.CUSTOMER_MASTER_UPSERT_SQL),
    (P.run_customer_change_diff, P.CUSTOMER_CHANGE_DIFF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, odd_dir, job, sql):
    for d in (medium_dir, odd_dir):
        assert_same(job(spark, d), sql, d)


def test_dirty_csv_keeps_every_line(spark, tmp_path):
    # made-up export lines with blank, quoted, multi-line and unconvertible fields
    rows = [
        ("f.csv", 2, "1", "Ann", "O'Neil, Jr.", "Gold", "CA", "Search", "2025-01-02", "30"),
        ("f.csv", 3, "2", "", '  "quoted"  ', None, "ny", " Email", "", ""),
        ("f.csv", 4, "3", "   ", "two\nlines", "Silver", "TX", "Direct", "2025-02-30", "34.0"),
        ("f.csv", 5, " 4 ", "\t", "x" * 5000, "Bronze", "WA", "Referral", "03/04/2025", "abc"),
        ("f.csv", 6, "N/A", "Zoë", "Ивanov", "Platinum", "OR", "Affiliate", " 2024-12-31 ", "-1"),
    ]
    cols = "source_file string, line_no long, " + ", ".join(f"{c} string" for c in C.CSV_COLUMNS[2:])
    lines = spark.createDataFrame(rows, cols)
    back = C.round_trip_as_text(lines, str(tmp_path / "csv"))
    got = {r.line_no: r for r in back.collect()}
    assert len(got) == 5
    assert got["4"].first_name == "   " and got["4"].last_name == "two\nlines"
    assert got["3"].first_name is None and got["3"].loyalty_tier is None
    assert got["3"].last_name == '  "quoted"  ' and got["3"].marketing_channel == " Email"
    assert got["5"].last_name == "x" * 5000 and got["5"].first_name == "\t"
    assert got["2"].last_name == "O'Neil, Jr." and got["6"].last_name == "Ивanov"
    typed = {r.line_no: r for r in C.retype_columns(lines).collect()}
    assert typed[4].age == 34 and typed[4].signup_date is None and typed[4].failed_fields == ["signup_date"]
    assert typed[4].first_name is None
    assert typed[5].customer_id == 4 and typed[5].failed_fields == ["signup_date", "age"]
    assert typed[6].customer_id is None and typed[6].age == -1 and str(typed[6].signup_date) == "2024-12-31"
    assert typed[6].failed_fields == ["customer_id"]
    assert typed[3].failed_fields == [] and typed[3].first_name is None and typed[3].age is None


def test_upsert_is_idempotent(spark, odd_dir):
    customers = P.customers_in(spark, odd_dir)
    lines = P.customer_import_in(spark, odd_dir)
    once = P.write_customer_master(customers, lines, scratch_path(spark, "master-test"))
    twice = P.write_customer_master(once, lines, scratch_path(spark, "master-test"))
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.select("customer_id").distinct().count() == once.count()


def test_inferred_load_reads_every_line(spark, odd_dir):
    df = P.run_csv_load_inferred(spark, odd_dir)
    assert df.count() == P.customer_import_in(spark, odd_dir).count()
    assert "line_no" in df.columns and F is not None
