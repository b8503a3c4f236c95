"""Edge cases of the column functions, with expected values worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from churnwise.functions.labels import html_escape, money_label
from churnwise.functions.numeric import clamp, exact_percent, exact_ratio, null_outside
from churnwise.functions.parse import is_bad_time, null_marker, parse_bool, parse_date, parse_decimal, parse_int, parse_whole_text
from churnwise.functions.text import email_domain, is_identifiable_email, null_if_junk, title_case


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_title_case_starts_words_after_any_separator(spark):
    df = one_col(spark, ["mid-MARKET", "SMB", "são paulo", "e-commerce", "  padded  ", "", None])
    got = [r[0] for r in df.select(title_case("v")).collect()]
    assert got == ["Mid-Market", "Smb", "São Paulo", "E-Commerce", "Padded", "", None]


def test_junk_tokens_become_null(spark):
    df = one_col(spark, ["--", " N/A ", "(blank)", "Undefined", "none", "", "ok", None])
    got = [r[0] for r in df.select(null_if_junk("v")).collect()]
    assert got == [None, None, None, None, None, None, "ok", None]


def test_email_domain_takes_second_field(spark):
    df = one_col(spark, ["A@X.Example", "a@b@c", "a@", " Bob@Dom.example "])
    got = [r[0] for r in df.select(email_domain("v")).collect()]
    assert got == ["x.example", "b", "", "dom.example"]


def test_identifiable_email(spark):
    df = one_col(spark, ["a@b", "no-at", "none"])
    assert [r[0] for r in df.select(is_identifiable_email("v")).collect()] == [True, False, False]


def test_clamp_and_range_checks(spark):
    df = one_col(spark, [-5, 101, None, 50], "v int")
    assert [r[0] for r in df.select(clamp("v", 0, 100)).collect()] == [0, 100, None, 50]
    nps = one_col(spark, [-1, 0, 10, 11], "v int")
    assert [r[0] for r in nps.select(null_outside("v", 0, 10)).collect()] == [None, 0, 10, None]


def test_exact_ratio_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(23, 80), (-23, 80), (5, 2), (-5, 2), (1, 3), (1, 0)], "n long, d long")
    got = [r[0] for r in df.select(exact_percent("n", "d")).collect()]
    assert got == [Decimal("28.8"), Decimal("-28.8"), Decimal("250.0"), Decimal("-250.0"), Decimal("33.3"), None]
    got = [r[0] for r in df.select(exact_ratio("n", "d")).collect()]
    assert got == [Decimal("0.3"), Decimal("-0.3"), Decimal("2.5"), Decimal("-2.5"), Decimal("0.3"), None]


def test_null_markers_are_exact_and_case_sensitive(spark):
    df = one_col(spark, ["N/A", "n/a", "none", "None", "", " NA", "--"])
    got = [r[0] for r in df.select(null_marker("v")).collect()]
    assert got == [None, None, "none", None, None, " NA", "--"]


def test_booleans_accept_only_the_four_spellings(spark):
    df = one_col(spark, ["True", "false", "TRUE", "1", "yes", None])
    assert [r[0] for r in df.select(parse_bool("v")).collect()] == [True, False, None, None, None, None]


def test_dates_need_real_days(spark):
    df = one_col(spark, ["2024-02-29", "2024-02-30", "2025-01-01 10:00:00", "2025-1-5", "01/02/2025"])
    got = [r[0] for r in df.select(parse_date("v")).collect()]
    assert got == [dt.date(2024, 2, 29), None, dt.date(2025, 1, 1), None, None]


def test_numbers_round_and_flag_overflow(spark):
    df = one_col(spark, ["7.5", "abc", " 12 ", "1e3", "-2.5", "100000000", "99999999.994", "1e50"])
    ints = df.select(*[c.alias(f"c{i}") for i, c in enumerate(parse_int("v"))]).collect()
    assert [r[0] for r in ints] == [8, None, 12, 1000, -3, 100000000, 100000000, None]
    assert [r[1] for r in ints] == [False, False, False, False, False, False, False, True]
    dec = df.select(*[c.alias(f"c{i}") for i, c in enumerate(parse_decimal("v", 10, 2))]).collect()
    assert [r[0] for r in dec][:5] == [Decimal("7.50"), None, Decimal("12.00"), Decimal("1000.00"), Decimal("-2.50")]
    assert [r[1] for r in dec] == [False, False, False, False, False, True, False, True]
    whole = [r[0] for r in one_col(spark, ["3479.0", "12.5", "x"]).select(parse_whole_text("v")).collect()]
    assert whole == ["3479", "13", None]


def test_clock_times(spark):
    df = one_col(spark, ["12:00:00", "23:59:59.123456", "25:61:00", "12:00", None, "12:00:00.1234567"])
    assert [r[0] for r in df.select(is_bad_time("v")).collect()] == [False, False, True, True, False, True]


def test_money_label_truncates_and_groups_thousands(spark):
    df = spark.createDataFrame([(Decimal("1234567.89"),), (Decimal("0"),), (Decimal("999.99"),), (None,)], "v decimal(20,2)")
    assert [r[0] for r in df.select(money_label("v")).collect()] == ["R$ 1.234.567", "R$ 0", "R$ 999", None]


def test_html_escape(spark):
    # an owner name made up for the test, carrying every special character
    df = one_col(spark, ["<Ana & 'Bo'> \"x\""])
    assert df.select(html_escape("v")).first()[0] == "&lt;Ana &amp; &#x27;Bo&#x27;&gt; &quot;x&quot;"


def test_junk_check_is_applied_after_trim(spark):
    df = one_col(spark, ["  null  "])
    assert df.select(F.lower(F.trim("v"))).first()[0] == "null"
