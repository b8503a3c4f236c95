"""Learned views, estimates and graph components against held-out data, exact
counts and a brute-force union-find."""

import datetime as dt

from pyspark.sql import functions as F

from churnwise.operators import analytics, families
from churnwise.operators.components import connected_components
from churnwise.operators.signals import account_engagement
from churnwise.plans.context import silver
from churnwise.sources.tables import Bronze


def test_active_user_estimate_within_five_percent(spark, sf_mid):
    s = silver(spark, sf_mid)
    exact = {r.account_id: r.active_users_30d for r in account_engagement(s.events, s.as_of).collect()}
    est = {r.account_id: r.active_users_est for r in analytics.approx_active_users(s.events, s.as_of).collect()}
    assert set(exact) == set(est)
    assert all(abs(est[a] - exact[a]) <= 0.05 * exact[a] for a in exact)


def _union_find(accounts, events):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_domain = {}
    for acc, dom in accounts:
        find(acc)
        if dom is not None:
            by_domain.setdefault(dom, []).append(acc)
    for accs in by_domain.values():
        for a in accs[1:]:
            union(accs[0], a)
    by_org = {}
    for org, dom in events:
        if dom in by_domain:
            by_org.setdefault(org, set()).add(by_domain[dom][0])
    for accs in by_org.values():
        accs = sorted(accs)
        for a in accs[1:]:
            union(accs[0], a)
    return {a: find(a) for a, _ in accounts}


def test_family_components_match_union_find(spark, sf_small):
    s = silver(spark, sf_small)
    ev = Bronze(spark, sf_small).events
    got = {r.account_id: (r.family_id, r.family_size) for r in families.account_family_components(s.accounts, ev).collect()}
    acc = [(r.account_id, r.email_domain) for r in s.accounts.collect()]
    pairs = [
        (r.org_id, r.d)
        for r in ev.filter(F.col("admin_email").contains("@"))
        .select("org_id", F.split_part(F.lower(F.trim("admin_email")), F.lit("@"), F.lit(2)).alias("d"), "admin_email")
        .filter(~F.lower(F.trim("admin_email")).isin("", "n/a", "na", "null", "none", "-", "--", "undefined", "(blank)"))
        .collect()
    ]
    want = _union_find(acc, pairs)
    sizes = {}
    for root in want.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert got == {a: (root, sizes[root]) for a, root in want.items()}


def test_top_orgs_keeps_ties_at_the_cut(spark):
    rows = [("o1", 3), ("o2", 2), ("o3", 2), ("o4", 1)]
    ev = spark.createDataFrame(
        [(o, dt.date(2025, 6, 30)) for o, n in rows for _ in range(n)], "source_org_id string, event_date date"
    )
    got = sorted((r.source_org_id, r.events, r.rank) for r in analytics.top_orgs_by_activity(ev, "2025-06-30", k=2).collect())
    assert got == [("o1", 3, 1), ("o2", 2, 2), ("o3", 2, 2)]


def test_a_long_path_is_one_component(spark):
    path = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)] + [("z1", "z2"), ("z2", "z1"), ("y", "y"), (None, "x")]
    star = [("hub", f"s{i:03d}") for i in range(400)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(path + star, "src string, dst string")).collect()}
    want = {f"n{i:04d}": "n0000" for i in range(301)} | {"z1": "z1", "z2": "z1", "y": "y", "hub": "hub"} | {f"s{i:03d}": "hub" for i in range(400)}
    assert got == want


def test_small_accounts_are_counted_within_the_bound(spark):
    import datetime as dt

    rows = [(f"A{i}", dt.date(2025, 6, 20), f"u{i}-{j % (i % 12 + 1)}") for i in range(3000) for j in range(15)]
    events = spark.createDataFrame(rows, "account_id string, event_date date, user_id string")
    got = analytics.approx_active_users(events, dt.date(2025, 6, 30)).collect()
    assert len(got) == 3000 and all(r.active_users_est == int(r.account_id[1:]) % 12 + 1 for r in got)
