"""Text cleaning expressions, all built from native Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnwise.config import JUNK_TOKENS

# A word is a maximal run of letters and digits; everything else separates words.
_WORD_OR_GAP = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Strip leading and trailing space characters only (tabs survive)."""
    return F.trim(col_(c))


def normalize_text(c, lower: bool = False) -> Column:
    t = trim_spaces(c)
    return F.lower(t) if lower else t


def title_case(c) -> Column:
    """Trim, then upper-case the first character of every run of letters and
    digits and lower-case the rest; separators stay as they are.

    Unlike ``initcap`` a word starts after any non-alphanumeric character, so
    ``mid-MARKET`` becomes ``Mid-Market``.
    """
    tokens = F.regexp_extract_all(trim_spaces(c), F.lit(_WORD_OR_GAP), 0)
    cased = F.transform(
        tokens,
        lambda t: F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30))),
    )
    return F.when(col_(c).isNotNull(), F.array_join(cased, ""))


def is_junk(c) -> Column:
    """True when the trimmed, lower-cased value is a placeholder token."""
    return F.lower(trim_spaces(c)).isin(*JUNK_TOKENS)


def null_if_junk(c) -> Column:
    c = col_(c)
    return F.when(~is_junk(c), c)


def email_domain(c) -> Column:
    """Text between the first and second '@' of the trimmed, lower-cased address."""
    return F.split_part(normalize_text(c, lower=True), F.lit("@"), F.lit(2))


def is_identifiable_email(c) -> Column:
    """An address that contains '@' and is not a placeholder."""
    c = col_(c)
    return c.contains("@") & ~is_junk(c)
