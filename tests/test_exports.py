"""CSV exports read back to the same rows; a rerun replaces the output whole."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tenderscope.sources.exports import SCORED_CSV_SCHEMA, read_csv_run, results_csv, write_csv_run


def test_round_trip_keeps_texts(spark, scratch):
    # Made-up scored rows whose texts hold commas, quotes, line breaks and surrounding spaces, are empty or missing.
    rows = [
        ('L,1', 1, ' 007 ', 1.5, 0.0, "2023-01-01 10:00:00", None, 0.1, 0.2, 0.3, 0.4, 0.25, "GREEN"),
        ("", 3, None, 2.5, 0.0, "2023-01-01 10:00:00", None, 0.1, 0.2, 0.3, 0.4, 0.25, "GREEN"),
        (None, 4, "", 2.5, 0.0, "2023-01-01 10:00:00", None, 0.1, 0.2, 0.3, 0.4, 0.25, "GREEN"),
        ('two\nlines, "and"\r\none\rmore\n', 5, '""', 2.5, 0.0, "2023-01-01 10:00:00", None, 0.1, 0.2, 0.3, 0.4, 0.25, "GREEN"),
        ('L"2"', 2, "nan", 1e9, -5.0, "2024-02-29 00:00:00", 7, 1.0, 0.9, 0.0, 0.5, 0.6, "YELLOW"),
    ]
    schema = SCORED_CSV_SCHEMA.replace("timestamp_ntz", "string")
    df = spark.createDataFrame(rows, schema).withColumn("accept_date", F.col("accept_date").cast("timestamp_ntz"))
    target = os.path.join(scratch, "export")
    write_csv_run(results_csv(df), target)
    first = read_csv_run(spark, target, SCORED_CSV_SCHEMA)
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    write_csv_run(results_csv(df.limit(1)), target)
    assert read_csv_run(spark, target, SCORED_CSV_SCHEMA).count() == 1
    assert all(name.startswith("_") for name in os.listdir(target))


def test_batch_job_reads_csv_without_row_ids(spark, scratch):
    from tenderscope.plans.batch import run_analysis
    from tenderscope.sources.exports import latest_run, read_csv_run

    # Made-up CSV export: a repeated line stays two contracts.
    header = "lot_id,provider_bin,customer_bin,contract_sum,paid_sum,accept_date,order_method_id"
    body = [f"L{i},{100 + i % 3},C{i % 2},{1000 + 10 * i},5,2023-01-{1 + i:02d},{1 + i % 2}" for i in range(12)]
    path = os.path.join(scratch, "in.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join([header, *body, body[0]]) + "\n")
    run = run_analysis(spark, path, os.path.join(scratch, "out"), fmt="csv", report_dir=os.path.join(scratch, "report"))
    assert run.valid_count == 13
    assert read_csv_run(spark, os.path.join(scratch, "out"), SCORED_CSV_SCHEMA).count() == 13
    assert len(run.top) == 10
    report = [r.value for r in spark.read.text(latest_run(spark, os.path.join(scratch, "report"))).collect()]
    assert report[0].isupper() and "Contracts scored: 13" in report and report[-1].startswith("Lot L")
