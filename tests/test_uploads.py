"""Parsing uploaded CSV lines: header lookup, quoting, byte-order marks and carriage returns."""

from __future__ import annotations

import csv
import io
import random

from tenderscope.plans.uploads import score_uploaded_files, upload_file_summaries
from tenderscope.sources.uploads import parse_upload_files, rejected_upload_files, split_fields

HEADER = "lot_id,provider_bin,customer_bin,contract_sum,paid_sum,accept_date,order_method_id"


def _lines(spark, files):
    rows = [(fid, i + 1, line) for fid, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_id bigint, line_no int, line string")


def test_parse_and_reject(spark):
    # Made-up upload files: a BOM header with CR endings, a quoted lot name, and a file missing a column.
    files = {
        1: ["﻿" + "status," + HEADER + "\r", 'x,"L,1",100,C1,"5""00",5,2023-01-01,1\r', "\r", "y,L2,100,,7,,01.02.2023,6\r"],
        2: ["lot_id,provider_bin,customer_bin,Contract_Sum,paid_sum,accept_date,order_method_id", "L,1,C,5,5,2023-01-01,1"],
    }
    lines = _lines(spark, files)
    parsed = [tuple(r) for r in parse_upload_files(lines).orderBy("line_no").collect()]
    assert parsed == [
        (1, 2, "L,1", "100", "C1", '5"00', "5", "2023-01-01", "1"),
        (1, 4, "L2", "100", None, "7", None, "01.02.2023", "6"),
    ]
    assert [tuple(r) for r in rejected_upload_files(lines).collect()] == [(2, "contract_sum")]


def test_files_are_scored_apart(spark):
    # Made-up contract lines; the second file reuses the first file's lines with other paid sums.
    body = [f"L{i},{100 + i % 3},C{i % 4},{1000 + 37 * i},{500},2023-01-{1 + i % 28:02d},{1 + i % 3}" for i in range(40)]
    one = {7: [HEADER] + body}
    two = {7: [HEADER] + body, 8: [HEADER] + [b.replace(",500,", ",900,") for b in body[:10]]}
    alone = score_uploaded_files(_lines(spark, one)).orderBy("line_no").collect()
    together = score_uploaded_files(_lines(spark, two)).filter("file_id = 7").orderBy("line_no").collect()
    assert alone == together and len(alone) == 40
    summary = upload_file_summaries(_lines(spark, two), score_uploaded_files(_lines(spark, two))).orderBy("file_id")
    assert [(r.file_id, r.accepted, r.data_lines, r.valid_contracts) for r in summary.collect()] == [
        (7, True, 40, 40),
        (8, True, 10, 10),
    ]


def test_rejected_file_summary(spark):
    # Made-up files: one lacks paid_sum and accept_date, one is complete.
    files = {
        3: ["lot_id,provider_bin,customer_bin,contract_sum,order_method_id", "L,1,C,5,1"],
        4: [HEADER, "L,1,C,5,5,2023-01-01,1", ""],
    }
    lines = _lines(spark, files)
    summary = upload_file_summaries(lines, score_uploaded_files(lines)).orderBy("file_id").collect()
    assert [(r.file_id, r.accepted, r.missing_columns, r.data_lines, r.valid_contracts, r.green + r.yellow + r.red)
            for r in summary] == [(3, False, "paid_sum, accept_date", 1, 0, 0), (4, True, "", 1, 1, 1)]


def test_a_short_line_costs_only_itself(spark):
    header = "lot_id,provider_bin,customer_bin,contract_sum,paid_sum,accept_date,order_method_id"
    lines = [(1, 1, header), (1, 2, "7,1"), (1, 3, "8,1,2,3,4,2023-01-01,6"), (2, 1, header), (2, 2, "9,1,2,3,4,2023-01-01,6")]
    rows = parse_upload_files(spark.createDataFrame(lines, "file_id bigint, line_no int, line string")).collect()
    assert {(r.file_id, r.lot_id, r.order_method_id) for r in rows} >= {(1, "8", "6"), (2, "9", "6")}


def test_fields_come_back_as_a_csv_writer_wrote_them(spark):
    # Made-up fields with many commas and quotes, and one very long line.
    rng = random.Random(1)
    rows = [["".join(rng.choices('a ,"', k=rng.randrange(5))) for _ in range(rng.randrange(2, 7))] for _ in range(300)]
    rows.append(['x,"y",' * 20_000, "", "z" * 100_000])
    lines = []
    for i, row in enumerate(rows):
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow(row)
        lines.append((i, out.getvalue()))
    df = spark.createDataFrame(lines, "i int, line string")
    got = [r[0] for r in df.orderBy("i").select(split_fields(df.line)).collect()]
    assert got == [[field or None for field in row] for row in rows]


def test_a_header_with_an_empty_name(spark):
    # Made-up files with a saved index column: one is complete, one lacks paid_sum.
    files = {1: ["," + HEADER, "0,L,1,C,5,5,2023-01-01,1"], 2: ["," + HEADER.replace("paid_sum", '""'), "0,L,1,C,5,5,2023-01-01,1"], 3: [HEADER, "L,1,C,5,5,2023-01-01,1"]}
    lines = _lines(spark, files)
    assert [tuple(r) for r in rejected_upload_files(lines).collect()] == [(2, "paid_sum")]
    scored = score_uploaded_files(lines).select("file_id", "lot_id", "order_method_id").collect()
    assert sorted(map(tuple, scored)) == [(1, "L", 1), (3, "L", 1)]
