"""Alert datasets: routing, per-report summaries, portfolio rows, labels, the
outbox and the per-report exports.

A *report* is the overall one (every scored account, owner or not) or one per
customer-success owner. All reports are built in one grouping over gold rather
than one scan per owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.config import LEVEL_HIGH, LEVEL_LOW, LEVEL_MEDIUM
from churnwise.functions.labels import date_label, file_stem, html_escape, money_label
from churnwise.operators.reports import SIGNALS, suggested_actions_col
from churnwise.operators.silver import as_date

REPORT_KEY = ("is_overall", "report_owner")
PORTFOLIO_COLUMNS = (
    "is_overall", "report_owner", "risk_rank", "account_id", "company_name", "cs_owner", "plan", "mrr",
    "churn_score", "risk_level", *SIGNALS, "suggested_actions",
)
MONEY_SUM = "decimal(20,2)"

_WS_EDGES = r"^\s+|\s+$"


def _strip(c):
    return F.regexp_replace(c, _WS_EDGES, "")


def parse_routes(routes: DataFrame) -> DataFrame:
    """Routing lines 'Name=address' to one (name, address) per name; last line wins.

    A line is stripped of surrounding white space; one without '=' is ignored;
    name and address are split at the first '=' and stripped again.
    """
    line = _strip(F.col("line"))
    parsed = routes.select(
        "line_no",
        F.when(line.contains("="), _strip(F.regexp_extract(line, r"(?s)^([^=]*)=", 1))).alias("name"),
        F.when(line.contains("="), _strip(F.regexp_extract(line, r"(?s)^[^=]*=(.*)$", 1))).alias("address"),
    ).filter(F.col("name").isNotNull())
    return parsed.groupBy("name").agg(F.max_by("address", "line_no").alias("address"))


def route_recipients(gold: DataFrame, routes: DataFrame) -> DataFrame:
    """Every owner with scored accounts and the address it is routed to, if any."""
    owners = gold.filter(F.col("cs_owner").isNotNull()).select("cs_owner").distinct()
    addr = parse_routes(routes).withColumnRenamed("name", "cs_owner")
    email = F.when(F.col("address") != "", F.col("address"))
    return owners.join(addr, "cs_owner", "left").select(
        "cs_owner", email.alias("email"), email.isNotNull().alias("routed")
    )


def _level_sums(df: DataFrame, *keys) -> DataFrame:
    lvl = F.col("risk_level")

    def mrr_of(level):
        return F.sum(F.when(lvl == level, F.col("mrr")))

    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(lvl == LEVEL_HIGH).alias("n_alto"),
        F.count_if(lvl == LEVEL_MEDIUM).alias("n_medio"),
        F.count_if(lvl == LEVEL_LOW).alias("n_baixo"),
        mrr_of(LEVEL_HIGH).alias("mrr_alto"),
        mrr_of(LEVEL_MEDIUM).alias("mrr_medio"),
        mrr_of(LEVEL_LOW).alias("mrr_baixo"),
    )


def report_totals(gold: DataFrame) -> DataFrame:
    """Per report: accounts and, per level, account count and MRR (0 when empty).

    Gold is grouped once by owner; the overall row is the sum of those owner
    rows, a global aggregate that yields its row of zeros even on empty gold.
    """
    per_owner = _level_sums(gold, "cs_owner")
    measures = ("accounts", "n_alto", "n_medio", "n_baixo", "mrr_alto", "mrr_medio", "mrr_baixo")
    overall = per_owner.agg(*[F.sum(m).alias(m) for m in measures]).select(
        F.lit(True).alias("is_overall"), F.lit(None).cast("string").alias("report_owner"), *measures
    )
    owners = per_owner.filter(F.col("cs_owner").isNotNull()).select(
        F.lit(False).alias("is_overall"), F.col("cs_owner").alias("report_owner"), *measures
    )
    both = overall.unionByName(owners)
    return both.select(
        *REPORT_KEY,
        *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in ("accounts", "n_alto", "n_medio", "n_baixo")],
        *[F.coalesce(F.col(m), F.lit(0)).cast(MONEY_SUM).alias(m) for m in ("mrr_alto", "mrr_medio", "mrr_baixo")],
    )


def level_summary(gold: DataFrame) -> DataFrame:
    return report_totals(gold).select(*REPORT_KEY, "n_alto", "n_medio", "n_baixo", "mrr_alto", "mrr_medio", "mrr_baixo")


def portfolio_headline(gold: DataFrame) -> DataFrame:
    """Accounts, level counts and MRR at risk (high plus medium) per report."""
    t = report_totals(gold)
    return t.select(
        *REPORT_KEY, "accounts", "n_alto", "n_medio", "n_baixo",
        (F.col("mrr_alto") + F.col("mrr_medio")).cast(MONEY_SUM).alias("mrr_at_risk"),
    )


def portfolio_rows(gold: DataFrame) -> DataFrame:
    """Ranked rows of every report, keeping the global rank.

    Overall rows carry the owner; owner rows carry the suggested actions.
    """
    base = ("risk_rank", "account_id", "company_name")
    rest = ("plan", "mrr", "churn_score", "risk_level", *SIGNALS)
    overall = gold.select(
        F.lit(True).alias("is_overall"), F.lit(None).cast("string").alias("report_owner"), *base, "cs_owner", *rest,
        F.lit(None).cast("string").alias("suggested_actions"),
    )
    owners = gold.filter(F.col("cs_owner").isNotNull()).select(
        F.lit(False).alias("is_overall"), F.col("cs_owner").alias("report_owner"), *base,
        F.lit(None).cast("string").alias("cs_owner"), *rest, suggested_actions_col().alias("suggested_actions"),
    )
    return overall.unionByName(owners).orderBy(
        F.col("is_overall").desc(), F.col("report_owner").asc_nulls_first(), "risk_rank", "account_id"
    )


def _labels(as_of) -> list:
    """Label columns of a headline row."""
    d = as_date(as_of)
    return [
        money_label("mrr_at_risk").alias("mrr_label"),
        date_label(d).alias("date_label"),
        file_stem(F.col("report_owner"), F.col("is_overall"), d).alias("file_stem"),
    ]


def report_labels(headline: DataFrame, as_of=None) -> DataFrame:
    return headline.select(*REPORT_KEY, *_labels(as_of))


SUBJECT_PREFIX = "\U0001f6a8 Alerta de risco — "


def _html_body(greeting, n_alto, n_medio, mrr_label):
    return F.concat(
        F.lit("<!DOCTYPE html><html><body><p>"), greeting,
        F.lit("</p><p>Resumo do risco de churn da carteira:</p><ul><li>Contas em risco alto: <b>"),
        n_alto.cast("string"),
        F.lit("</b></li><li>Contas em risco médio: <b>"), n_medio.cast("string"),
        F.lit("</b></li><li>MRR em risco: <b>"), F.coalesce(html_escape(mrr_label), F.lit("-")),
        F.lit("</b></li></ul><p>O relatório completo segue em anexo.</p></body></html>"),
    )


def alert_outbox(gold: DataFrame, routes: DataFrame, as_of=None, manager_email: str | None = None) -> DataFrame:
    """One message per reachable recipient: the manager's overall summary and
    every routed owner's portfolio alert (also without high-risk accounts)."""
    reports = portfolio_headline(gold).select("*", *_labels(as_of))
    parts = []
    if manager_email:
        parts.append(
            reports.filter(F.col("is_overall")).select(
                F.lit(manager_email).alias("recipient_email"),
                F.lit(True).alias("is_overall"),
                F.lit(None).cast("string").alias("cs_owner"),
                F.concat(F.lit(SUBJECT_PREFIX + "Resumo Geral "), F.col("date_label")).alias("subject"),
                "n_alto", "n_medio", "mrr_label", F.col("file_stem").alias("report_stem"),
                _html_body(F.lit("Olá, time de CS!"), F.col("n_alto"), F.col("n_medio"), F.col("mrr_label")).alias("html_body"),
            )
        )
    routed = route_recipients(gold, routes).filter(F.col("routed"))
    owners = reports.filter(~F.col("is_overall")).join(routed, F.col("report_owner") == F.col("cs_owner"))
    parts.append(
        owners.select(
            F.col("email").alias("recipient_email"),
            F.lit(False).alias("is_overall"),
            "cs_owner",
            F.concat(
                F.lit(SUBJECT_PREFIX + "Sua Carteira "), F.col("date_label"), F.lit(" ("),
                F.col("n_alto").cast("string"), F.lit(" em risco alto)"),
            ).alias("subject"),
            "n_alto", "n_medio", "mrr_label", F.col("file_stem").alias("report_stem"),
            _html_body(F.concat(F.lit("Olá, "), html_escape("cs_owner"), F.lit("!")), F.col("n_alto"), F.col("n_medio"), F.col("mrr_label")).alias("html_body"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PORTFOLIO_SCHEMA = T.StructType(
    [
        T.StructField("risk_rank", T.LongType()), T.StructField("account_id", T.StringType()),
        T.StructField("company_name", T.StringType()), T.StructField("cs_owner", T.StringType()),
        T.StructField("plan", T.StringType()), T.StructField("mrr", T.DecimalType(10, 2)),
        T.StructField("churn_score", T.IntegerType()), T.StructField("risk_level", T.StringType()),
        *[T.StructField(s, T.IntegerType()) for s in SIGNALS],
        T.StructField("suggested_actions", T.StringType()),
        T.StructField("is_overall", T.BooleanType()), T.StructField("report_owner", T.StringType()),
    ]
)


def write_portfolios(rows: DataFrame, out_dir: str, fmt: str = "parquet") -> None:
    """Write one dataset per report under ``out_dir``, keyed by the owner itself.

    Rows are range-partitioned on (report, rank), so a large portfolio is spread
    over several tasks instead of one, and each report folder's files, read in
    name order, are in rank order.
    """
    ordered = rows.repartitionByRange(*REPORT_KEY, "risk_rank", "account_id").sortWithinPartitions(
        *REPORT_KEY, "risk_rank", "account_id"
    )
    ordered.write.mode("overwrite").partitionBy(*REPORT_KEY).format(fmt).save(out_dir)


def read_portfolios(spark, out_dir: str, fmt: str = "parquet") -> DataFrame:
    df = spark.read.schema(PORTFOLIO_SCHEMA).format(fmt).load(out_dir)
    return df.select(*PORTFOLIO_COLUMNS)


def export_portfolios(spark, gold: DataFrame, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Export every report's rows and return what was written, read back."""
    write_portfolios(portfolio_rows(gold), out_dir, fmt)
    return read_portfolios(spark, out_dir, fmt)
