"""Lost activity goes to the account that holds most of its tenant, worked out by hand."""

from churnwise.operators.lost_activity import recovered_events, recovered_tickets, score_corrections
from churnwise.operators.silver import Silver, matched_events, single_events
from tests import builders as b


def test_lost_rows_follow_their_tenant(spark):
    # made-up tenants: org-1 is mostly A1's, org-2 is half A1's and half A2's, org-3 has no linked row
    def event(i, org, email, day=5, **more):
        return {"event_id": i, "org_id": org, "admin_email": email, "user_id": i, "event_date": b.days_ago(day), **more}

    events = b.events(spark, [
        event("k1", "org-1", "u@one.example", 40), event("k2", "ORG-1 ", "u@one.example", 41), event("k3", "org-1", "u@two.example", 42),
        event("k4", "org-2", "u@one.example", 43), event("k5", "org-2", "u@two.example", 44),
        event("l1", " Org-1", "u@private.example"), event("l2", "org-1", "no address"), event("l3", "org-1", None),
        event("l3b", "org-1", "u@other.example", user_id="l3"),  # a retry of l3
        event("k1b", "org-1", "u@private.example", 40, user_id="k1"),  # a retry of k1, which is linked
        event("f1", "org-1", "u@private.example", -2), event("l4", "org-2", "u@private.example"), event("l5", "org-3", "u@private.example"),
    ])
    tickets = b.tickets(spark, [
        {"ticket_id": "t1", "org_id": 7, "requester_email": "u@two.example"},
        {"ticket_id": "t2", "org_id": 7, "requester_email": "u@private.example", "priority": "high", "status": "open", "created_date": b.days_ago(3)},
        {"ticket_id": "t3", "org_id": 8, "requester_email": "u@private.example"},
    ])
    accounts = b.accounts(spark, [
        {"account_id": "A1", "billing_email": "x@one.example", "health_score": 90, "nps_score": 9},
        {"account_id": "A2", "billing_email": "x@two.example", "status": "Churned"},
    ])
    silver = Silver(accounts, b.contracts(spark, []), events, tickets, b.AS_OF)
    linked = single_events(matched_events(events, silver.accounts, b.AS_OF))
    more_events = recovered_events(events, linked, silver.accounts, b.AS_OF)
    more_tickets = recovered_tickets(tickets, silver.tickets, silver.accounts)
    assert {(r.event_id, r.account_id) for r in more_events.collect()} == {("l1", "A1"), ("l2", "A1"), ("l3", "A1")}
    assert [(r.ticket_id, r.account_id, r.priority) for r in more_tickets.collect()] == [("t2", "A2", "High")]

    changed = score_corrections(silver.accounts, silver.contracts, silver.events, silver.tickets, more_events, more_tickets, b.AS_OF)
    # A1 had no event in the last 30 days (30 points); with three of them, and three in the 30 days before, it has none
    assert {tuple(r) for r in changed.collect()} == {("A1", 3, 0, 30, 0), ("A2", 0, 1, None, None)}
