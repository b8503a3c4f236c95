"""Business constants shared by the cleaning, scoring and reporting steps."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Placeholder values that the silver layer treats as missing, compared after
# trimming spaces and lower-casing.
JUNK_TOKENS = ("", "n/a", "na", "null", "none", "-", "--", "undefined", "(blank)")

# Field texts that the feed reader turns into NULL: exact, case-sensitive, untrimmed.
NULL_MARKERS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Risk level labels, highest first.
LEVEL_HIGH = "Alto"
LEVEL_MEDIUM = "Medio"
LEVEL_LOW = "Baixo"
LEVELS = (LEVEL_HIGH, LEVEL_MEDIUM, LEVEL_LOW)

# Account statuses that are scored.
SCORABLE_STATUSES = ("Active", "At Risk")

# Customer-success actions, in the order they are listed, and the fallback.
ACTION_ENGAGEMENT = "Agendar check-in de engajamento"
ACTION_SUPPORT = "Escalar tickets criticos"
ACTION_FINANCE = "Contatar financeiro (overdue)"
ACTION_RENEWAL = "Iniciar renovacao contratual"
ACTION_SURVEY = "Pesquisa de satisfacao (NPS/Health)"
ACTION_MONITOR = "Monitorar"

DEFAULT_AS_OF = dt.date(2025, 6, 30)


@dataclass(frozen=True)
class ScoreConfig:
    """Windows, thresholds and points of the rule-based churn score."""

    recent_days: int = 30
    previous_days: int = 60
    csat_days: int = 90
    expiring_days: int = 30
    # engagement: points when the recent window is empty, and ratio ladders
    no_activity_points: int = 30
    steep_drop_points: int = 25  # recent / previous < 1/2
    drop_points: int = 15  # recent / previous < 3/4
    # support
    many_critical: int = 3
    many_critical_points: int = 25
    some_critical_points: int = 15
    many_reopened: int = 2
    many_reopened_points: int = 5
    some_reopened_points: int = 3
    critical_priorities: tuple = ("Critical", "High")
    open_statuses: tuple = ("Open", "In Progress")
    # contracts
    overdue_points: int = 15
    expiring_points: int = 10
    not_renewed_points: int = 10
    # CRM: health ladder (upper bound exclusive, points) and NPS ladder (inclusive)
    health_ladder: tuple = ((30, 15), (50, 10), (70, 5))
    nps_ladder: tuple = ((3, 10), (6, 5))
    nps_missing_points: int = 5
    # composite
    cap: int = 100
    high_cut: int = 60
    medium_cut: int = 35
    # actions
    action_engagement_min: int = 25
    action_support_min: int = 15
    action_crm_min: int = 10


DEFAULT_SCORE = ScoreConfig()
