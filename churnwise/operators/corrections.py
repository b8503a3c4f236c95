"""What a past scoring day would have shown if all its activity had been known."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_SCORE, ScoreConfig
from churnwise.operators.signals import engagement_points
from churnwise.operators.silver import EVENT_DEDUP_KEY, matched_events


def late_data_corrections(events: DataFrame, accounts_silver: DataFrame, as_of: dt.date, known_at: dt.datetime, cfg: ScoreConfig = DEFAULT_SCORE) -> DataFrame:
    """Accounts whose engagement at ``as_of`` differs between what was loaded by ``known_at`` and what is loaded now.

    Bronze events without ``ingested_at`` were always known. Of repeated events one
    counts, as in silver, and that may belong to another account once a later copy
    has arrived. Both sides come from one pass over the two windows' events; an
    account with older events only has no events and full points on both sides.
    """
    window = events.where(F.col("event_date") >= F.date_sub(F.lit(as_of), cfg.previous_days))
    rows = matched_events(window, accounts_silver, as_of)
    loaded = F.col("ingested_at")
    # the latest copy counts, one without a time being the latest, then the smallest id
    order = F.struct(loaded.isNotNull(), -F.unix_micros(loaded), "event_id")
    known = loaded.isNull() | (loaded <= F.lit(known_at))
    single = rows.groupBy(*EVENT_DEDUP_KEY).agg(F.min_by("account_id", F.when(known, order)).alias("then"), F.min_by("account_id", order).alias("now"))
    sides = single.unpivot("event_date", ["then", "now"], "side", "account_id").where("account_id IS NOT NULL")

    recent = F.col("event_date") >= F.date_sub(F.lit(as_of), cfg.recent_days)
    counts = sides.groupBy("account_id").agg(*[
        F.count_if((F.col("side") == side) & (recent if window == "last" else ~recent)).alias(f"{window}_{side}") for side in ("then", "now") for window in ("last", "prev")
    ])
    points = {side: engagement_points(F.col(f"last_{side}"), F.col(f"prev_{side}"), cfg).cast("int") for side in ("then", "now")}
    both = counts.select("account_id", *[c for s in ("then", "now") for c in (f"last_{s}", f"prev_{s}", points[s].alias(f"points_{s}"))])
    return both.where("last_then != last_now OR prev_then != prev_now").withColumn("false_alarm", F.col("points_then") > F.col("points_now"))
