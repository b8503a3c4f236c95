"""Formatting of money, dates, file stems and HTML text for reports and alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnwise.functions.text import col_

OVERALL_SLUG = "resumo_geral"


def money_label(c) -> Column:
    """'R$ ' and the amount truncated toward zero, '.' between thousands."""
    # integral division truncates toward zero; format_number alone would round
    whole = F.call_function("div", col_(c).cast("decimal(38,2)"), F.lit(1))
    return F.when(col_(c).isNotNull(), F.concat(F.lit("R$ "), F.translate(F.format_number(whole, 0), ",", ".")))


def date_label(d: Column) -> Column:
    return F.date_format(d, "dd/MM/yyyy")


def report_slug(owner: Column, is_overall: Column) -> Column:
    return F.when(is_overall, F.lit(OVERALL_SLUG)).otherwise(F.replace(F.lower(owner), F.lit(" "), F.lit("_")))


def file_stem(owner: Column, is_overall: Column, d: Column) -> Column:
    return F.concat(F.lit("churn_"), report_slug(owner, is_overall), F.lit("_"), F.date_format(d, "yyyyMMdd"))


def html_escape(c) -> Column:
    """Escape the five HTML-special characters (ampersand first)."""
    out = col_(c)
    for raw, esc in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out
