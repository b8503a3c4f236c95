"""Data-quality views: junk profiles, rejected rows, unresolved and shared
domains, and per-table row counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.text import email_domain, is_identifiable_email, is_junk, trim_spaces
from churnwise.operators.silver import as_date, domain_owners


def junk_value_profile(tables: dict) -> DataFrame:
    """Per (table, string column): rows, NULLs, junk placeholders, padded values."""
    parts = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in cols:
            v = F.col(c)
            aggs += [
                F.count_if(v.isNull()).alias(f"{c}__nulls"),
                F.count_if(v.isNotNull() & is_junk(v)).alias(f"{c}__junk"),
                F.count_if(v.isNotNull() & (v != trim_spaces(v))).alias(f"{c}__padded"),
            ]
        wide = df.agg(*aggs)
        stacked = F.inline(
            F.array(*[
                F.struct(
                    F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"),
                    F.col(f"{c}__junk").alias("junk"), F.col(f"{c}__padded").alias("padded"),
                )
                for c in cols
            ])
        )
        parts.append(wide.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), stacked).select(
            "table_name", "column_name", "rows", "nulls", "junk", "padded"
        ))
    return reduce(DataFrame.unionByName, parts)


def _rejects(df: DataFrame, table: str, key: str, rules) -> DataFrame:
    reason = None
    for cond, label in rules:
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    return df.select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"), reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def silver_rejects(bronze: dict, silver, as_of=None) -> DataFrame:
    """Bronze rows the silver rebuild drops, with the first rule that drops each."""
    d = as_date(as_of)
    acc = _rejects(bronze["crm_accounts"], "crm_accounts", "account_id", [(~F.coalesce(F.col("billing_email").contains("@"), F.lit(False)), "bad_email")])
    con = _rejects(
        bronze["crm_contracts"], "crm_contracts", "contract_id",
        [
            (F.col("start_date").isNull() | F.col("end_date").isNull(), "missing_dates"),
            (F.col("end_date") <= F.col("start_date"), "bad_period"),
        ],
    )
    owners = domain_owners(silver.accounts).select("_domain", F.lit(True).alias("_matched"))
    ev = bronze["user_activity_events"].withColumn("_domain", email_domain("admin_email")).join(owners, "_domain", "left")
    kept_ev = silver.events.select("event_id", F.lit(True).alias("_kept"))
    ev = ev.join(kept_ev, "event_id", "left")
    evr = _rejects(
        ev, "user_activity_events", "event_id",
        [
            (F.col("org_id").isNull() | F.col("event_date").isNull(), "missing_field"),
            (F.col("event_date") > d, "future_date"),
            (~F.coalesce(is_identifiable_email("admin_email"), F.lit(False)), "bad_email"),
            (F.col("_matched").isNull(), "unmatched_domain"),
            (F.col("_kept").isNull(), "duplicate"),
        ],
    )
    tk = bronze["support_tickets"].withColumn("_domain", email_domain("requester_email")).join(owners, "_domain", "left")
    tk = tk.join(silver.tickets.select("ticket_id", F.lit(True).alias("_kept")), "ticket_id", "left")
    tkr = _rejects(
        tk, "support_tickets", "ticket_id",
        [
            (~F.coalesce(is_identifiable_email("requester_email"), F.lit(False)), "bad_email"),
            (F.col("_matched").isNull(), "unmatched_domain"),
            (F.col("_kept").isNull(), "duplicate"),
        ],
    )
    return reduce(DataFrame.unionByName, [acc, con, evr, tkr])


def unresolved_activity_domains(events: DataFrame, tickets: DataFrame, accounts_silver: DataFrame) -> DataFrame:
    """Event and ticket address domains that match no cleaned account."""
    known = accounts_silver.filter(F.col("email_domain").isNotNull()).select(F.col("email_domain").alias("domain")).distinct()

    def side(df, col, source):
        # counting first leaves one row per domain to join, however busy the domain
        counts = df.filter(is_identifiable_email(col)).groupBy(email_domain(col).alias("domain")).agg(F.count(F.lit(1)).alias("rows"))
        return counts.join(known, "domain", "left_anti").select(F.lit(source).alias("source"), "domain", "rows")

    return side(events, "admin_email", "events").unionByName(side(tickets, "requester_email", "tickets"))


def shared_domains(accounts_silver: DataFrame) -> DataFrame:
    """Domains held by two or more accounts and the account that receives their activity."""
    a = accounts_silver.filter(F.col("email_domain").isNotNull())
    return a.groupBy("email_domain").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.min("account_id").alias("chosen_account_id"),
        F.sort_array(F.collect_list("account_id")).alias("account_ids"),
    ).filter(F.col("accounts") >= 2)


def layer_row_counts(silver) -> DataFrame:
    parts = [
        silver.accounts.agg(F.count(F.lit(1)).alias("registros")).select(F.lit("crm_accounts").alias("tabela"), "registros"),
        silver.contracts.agg(F.count(F.lit(1)).alias("registros")).select(F.lit("crm_contracts").alias("tabela"), "registros"),
        silver.events.agg(F.count(F.lit(1)).alias("registros")).select(F.lit("user_activity_events").alias("tabela"), "registros"),
        silver.tickets.agg(F.count(F.lit(1)).alias("registros")).select(F.lit("support_tickets").alias("tabela"), "registros"),
    ]
    return reduce(DataFrame.unionByName, parts)
