"""Reading feed CSV files (contents made up for the test)."""

import os

from churnwise.operators.ingest import conform
from churnwise.sources.csv_files import bind_headers, csv_scan
from churnwise.sources.feeds import ACCOUNT_FEED


def test_csv_scan_binds_by_header_and_numbers_lines(spark, scratch):
    folder = os.path.join(scratch, "feeds")
    os.makedirs(folder)
    with open(os.path.join(folder, "crm_accounts_2025-07-01_00000.csv"), "w", newline="") as f:
        f.write('billing_email,account_id,company_name,mrr\r\n')
        f.write('a@x.example,ACC-1,"Acme, ""Intl""",7.5\r\n')
        f.write('b@y.example,ACC-2,N/A,\r\n')
    lines = csv_scan(spark, folder, ACCOUNT_FEED).orderBy("line_no").collect()
    assert [(r.file_name, r.line_no, r.account_id, r.company_name, r.mrr, r.segment) for r in lines] == [
        ("crm_accounts_2025-07-01_00000.csv", 2, "ACC-1", 'Acme, "Intl"', "7.5", None),
        ("crm_accounts_2025-07-01_00000.csv", 3, "ACC-2", "N/A", "", None),
    ]
    typed = conform(csv_scan(spark, folder, ACCOUNT_FEED), ACCOUNT_FEED).orderBy("line_no").collect()
    assert typed[1].company_name is None and typed[1].mrr is None and str(typed[0].mrr) == "7.50"


def test_a_folder_of_files_with_faults_and_long_records(spark, scratch):
    for name, text in {
        "day1/a.csv": "\ufeffaccount_id,plan,company_name\r\nA1,\"two\r\nlines, \"\"quoted\"\"\",One\r\n\r\nA2\r\n", "day2/a.csv": "company_name,account_id\nTwo,A3\n",
        "day2/b.csv": "account_id,plan,company_name\n" + "".join(f"B{i},{'x' * 1000},\n" for i in range(5000)),
        "long.csv": "account_id,plan\nL1,Pro,extra\nL2,Pro\n", "unknown.csv": "account_id,colour\nU1,red\n", "twice.csv": "account_id,plan,plan\nT1,a,b\n", "none.csv": "", "head.csv": "account_id\n",
    }.items():
        os.makedirs(os.path.dirname(os.path.join(scratch, "in", name)), exist_ok=True)
        with open(os.path.join(scratch, "in", name), "w", newline="") as f:
            f.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")  # the large file would take many tasks
    rows = csv_scan(spark, os.path.join(scratch, "in/*/*.csv"), ACCOUNT_FEED).collect() + csv_scan(spark, os.path.join(scratch, "in/*.csv"), ACCOUNT_FEED).collect()
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    short = sorted((r.file_name.split("/in/")[-1], r.line_no, r.account_id, r.company_name, r.plan) for r in rows if r.file_name != "b.csv")
    assert short == [("day1/a.csv", 2, "A1", "One", 'two\nlines, "quoted"'), ("day1/a.csv", 3, "A2", "", ""), ("day2/a.csv", 2, "A3", "Two", None)]
    assert sorted((r.line_no, r.account_id) for r in rows if r.file_name == "b.csv") == [(i + 2, f"B{i}") for i in range(5000)]


def test_each_file_is_bound_by_its_own_header(spark):
    files = [
        ("a.csv", "﻿account_id,company_name,billing_email\r\nA1,\"One,\nTwo\",a@x.example\r\n\r\n"),
        ("b.csv", "billing_email,account_id,plan,company_name\nb@x.example,B1,,Bee\nc@x.example,B2\n"),
        ("empty.csv", "account_id,company_name\n"),
        ("long.csv", "account_id,plan\nL1,Pro,extra\n"),
        ("unknown.csv", "account_id,colour\nU1,red\n"),
        ("twice.csv", "account_id,plan,plan\nT1,a,b\n"),
        ("keyless.csv", "plan\na\n"),
        ("nothing.csv", ""),
    ]
    rows = bind_headers(spark.createDataFrame(files, "file_name string, content string"), ACCOUNT_FEED).collect()
    lines = sorted((r.file_name, r.line_no, r.account_id, r.company_name, r.billing_email, r.plan) for r in rows if r.line_no)
    assert lines == [
        ("a.csv", 2, "A1", "One,\nTwo", "a@x.example", None),
        ("b.csv", 2, "B1", "Bee", "b@x.example", ""),
        ("b.csv", 3, "B2", None, "c@x.example", None),
    ]
    notes = {r.file_name: (r.records, r.fault is None) for r in rows if not r.line_no}
    assert notes == {"empty.csv": (0, True), "long.csv": (1, False), "unknown.csv": (1, False), "twice.csv": (1, False), "keyless.csv": (1, False), "nothing.csv": (0, False)}
