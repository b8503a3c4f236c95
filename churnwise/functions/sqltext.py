"""DuckDB SQL fragments that restate the cleaning rules, for cross-engine checks.

The check queries built from these run in DuckDB over the same Parquet tables
and must return what the Spark jobs return.
"""

from __future__ import annotations

from churnwise.config import JUNK_TOKENS


def sq(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


JUNK_LIST = "(" + ", ".join(sq(t) for t in JUNK_TOKENS) + ")"


def trim(x: str) -> str:
    return f"trim({x}, ' ')"


def is_junk(x: str) -> str:
    return f"(lower({trim(x)}) IN {JUNK_LIST})"


def unjunk(x: str) -> str:
    return f"(CASE WHEN NOT {is_junk(x)} THEN {x} END)"


def title(x: str) -> str:
    words = f"regexp_extract_all({trim(x)}, '[\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+')"
    return f"(CASE WHEN {x} IS NOT NULL THEN array_to_string(list_transform({words}, lambda t: upper(t[1]) || lower(t[2:])), '') END)"


def domain(x: str) -> str:
    return f"split_part(lower({trim(x)}), '@', 2)"


def ratio(n: str, d: str, scale: int = 1, precision: int = 10) -> str:
    """Exact half-away-from-zero rounding of n/d for integers or 2-decimal values."""
    f = 10**scale
    nn = f"CAST(round(({n}) * 100) AS HUGEINT)"
    dd = f"CAST(round(({d}) * 100) AS HUGEINT)"
    units = f"((2 * {f} * abs({nn}) + abs({dd})) // (2 * abs({dd})))"
    return f"(CASE WHEN {dd} <> 0 THEN CAST(CAST(sign({nn}) * sign({dd}) * {units} AS DECIMAL(38,0)) / {f} AS DECIMAL({precision},{scale})) END)"


def percent(n: str, d: str) -> str:
    return ratio(f"(({n}) * 100)", d)
