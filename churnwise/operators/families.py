"""Corporate families: connected components of accounts linked by a shared
e-mail domain or by one analytics tenant active from several account domains.

The graph is bipartite (domain - tenant), so a domain or tenant shared by many
accounts adds one edge per pair of domain and tenant, never one per pair of
accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.text import email_domain, is_identifiable_email
from churnwise.operators.components import connected_components


def tenant_domain_edges(accounts_silver: DataFrame, events: DataFrame) -> DataFrame:
    """Edges (src, dst) from tenant to domain nodes, for domains held by some account."""
    known = accounts_silver.filter(F.col("email_domain").isNotNull()).select(F.col("email_domain").alias("_d")).distinct()
    return (
        events.filter(is_identifiable_email("admin_email") & F.col("org_id").isNotNull())
        .select(F.col("org_id"), email_domain("admin_email").alias("_d"))
        .distinct()
        .join(known, "_d")
        .select(F.concat(F.lit("o:"), "org_id").alias("src"), F.concat(F.lit("d:"), "_d").alias("dst"))
    )


def account_family_components(accounts_silver: DataFrame, events: DataFrame) -> DataFrame:
    """Family of every account: the smallest account_id reachable through shared
    domains and shared tenants.

    Accounts of one domain are one family from the start, so only the graph of
    tenants and domains is searched; each account then belongs where its domain
    does.
    """
    parts = connected_components(tenant_domain_edges(accounts_silver, events))
    domains = accounts_silver.filter(F.col("email_domain").isNotNull()).groupBy("email_domain").agg(F.min("account_id").alias("first"))
    placed = domains.join(parts, F.concat(F.lit("d:"), "email_domain") == parts.node, "left").select(
        "email_domain", "first", F.coalesce("component", F.concat(F.lit("d:"), "email_domain")).alias("part")
    )
    families = placed.groupBy("part").agg(F.min("first").alias("_fam"))
    of_domain = placed.join(families, "part").select("email_domain", "_fam")
    fam = accounts_silver.select("account_id", "email_domain").join(of_domain, "email_domain", "left").select(
        "account_id", F.coalesce("_fam", "account_id").alias("family_id")
    )
    sizes = fam.groupBy("family_id").agg(F.count(F.lit(1)).alias("family_size"))
    return fam.join(sizes, "family_id").select("account_id", "family_id", "family_size")
