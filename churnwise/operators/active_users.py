"""Active users over windows of any length, from one small summary for each account and day.

A summary says, for the users of a day, how many days ago they were last active.
A user counts once in a window, on their first active day in it, which is the one
whose gap reaches back beyond the window's start. So the numbers
are exact, and no user is looked at again to answer another window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_gaps(events_silver: DataFrame) -> DataFrame:
    """``account_id, day, gaps``: for each day with users, how many came back after how many days (NULL: their first)."""
    days = events_silver.where("user_id IS NOT NULL").select("account_id", "user_id", F.col("event_date").alias("day")).distinct()
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("account_id", "user_id").orderBy("day")))
    counts = days.select("account_id", "day", gap.alias("gap")).groupBy("account_id", "day", "gap").agg(F.count("*").alias("users"))
    return counts.groupBy("account_id", "day").agg(F.collect_list(F.struct("gap", "users")).alias("gaps"))


def active_user_trend(
    accounts: DataFrame, gaps: DataFrame, from_date: dt.date, to_date: dt.date, windows: tuple[int, ...] = (7, 30, 90)
) -> DataFrame:
    """``account_id, day, users_<n>d`` for every account and day: users active from ``n`` days before the day up to it."""
    steps = []
    for n in windows:
        # an entry counts from its day, or once the earlier visit has left the window, until it leaves the window itself
        starts = F.greatest(F.lit(0), F.coalesce(n + 1 - F.col("e.gap"), F.lit(0)))
        steps += [F.struct(F.date_add("day", starts).alias("day"), F.lit(n).alias("n"), F.col("e.users").alias("users")),
                  F.struct(F.date_add("day", n + 1).alias("day"), F.lit(n).alias("n"), (-F.col("e.users")).alias("users"))]
    moves = gaps.select("account_id", "day", F.explode("gaps").alias("e")).select("account_id", F.explode(F.array(*steps)).alias("s"))
    # what happened before the first day asked for is counted on it
    moves = moves.where(F.col("s.day") <= F.lit(to_date)).groupBy("account_id", F.greatest(F.col("s.day"), F.lit(from_date)).alias("day"))
    moves = moves.agg(*[F.sum(F.when(F.col("s.n") == n, F.col("s.users")).otherwise(0)).alias(f"users_{n}d") for n in windows])
    days = accounts.select("account_id", F.explode(F.sequence(F.lit(from_date), F.lit(to_date))).alias("day"))
    so_far = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = [F.sum(F.coalesce(f"users_{n}d", F.lit(0))).over(so_far).cast("double").alias(f"users_{n}d") for n in windows]
    return days.join(moves, ["account_id", "day"], "left").select("account_id", "day", *total)
