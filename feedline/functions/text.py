"""Text normalisation used for matching labels, e-mail addresses and headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default wait, in seconds, after a 429 response whose Retry-After is unusable.
DEFAULT_RETRY_AFTER_S = 10

# Leading and trailing white space, including Unicode blanks.
_EDGE_BLANKS = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c) -> Column:
    return F.regexp_replace(_col(c), _EDGE_BLANKS, "")


def normalize_source(c) -> Column:
    """Feed source label: trimmed and lower-cased, so drifted spellings unify."""
    return F.lower(strip_blanks(c))


def normalize_email(c) -> Column:
    """Trimmed, lower-cased address; '' becomes null."""
    e = F.lower(strip_blanks(c))
    return F.when(e != "", e)


def email_is_valid(c) -> Column:
    """Exactly one '@', something before it and a '.' somewhere after it."""
    e = _col(c)
    return F.coalesce(e.rlike(r"^[^@]+@[^@]*\.[^@]*$"), F.lit(False))


def retry_after_seconds(c) -> Column:
    """Retry-After header text -> wait in seconds; the default when missing or not a whole number.

    A number beyond the range of a long gives the longest wait there is.
    """
    t = strip_blanks(c)
    return F.when(t.rlike(r"^[0-9]+$"), F.coalesce(t.try_cast("long"), F.lit((1 << 63) - 1))).otherwise(
        F.lit(DEFAULT_RETRY_AFTER_S).cast("long"))


def retry_after_valid(c) -> Column:
    return F.coalesce(strip_blanks(c).rlike(r"^[0-9]+$"), F.lit(False))
