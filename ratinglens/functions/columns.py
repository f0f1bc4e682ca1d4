"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ratings are stars from 0.5 to 5.0 in half steps.
RATING_MIN = 0.5
RATING_MAX = 5.0
# Valid Unix times lie in [0, 4102444800), i.e. before 2100-01-01 UTC.
EPOCH_LIMIT = 4102444800
SECONDS_PER_DAY = 86400


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_half_star(rating: Column | str) -> Column:
    """True for 0.5, 1.0, ..., 5.0; false for off-scale or off-step values."""
    r = col_or_name(rating)
    doubled = r * F.lit(2.0)
    return (doubled == F.floor(doubled)) & (r >= RATING_MIN) & (r <= RATING_MAX)


def is_valid_epoch(epoch_s: Column | str) -> Column:
    e = col_or_name(epoch_s)
    return (e >= 0) & (e < EPOCH_LIMIT)


def utc_date_of_epoch(epoch_s: Column | str) -> Column:
    """The UTC calendar date ``epoch_s`` seconds after the epoch.

    Built from whole days, so the session time zone cannot shift it.
    """
    e = col_or_name(epoch_s)
    return F.date_from_unix_date(F.floor(e / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_date_of_timestamp(ts: Column | str) -> Column:
    """The UTC date of an instant, independent of the session time zone."""
    return utc_date_of_epoch(F.unix_seconds(col_or_name(ts)))


def whole_seconds(ts: Column | str) -> Column:
    """An instant cut to whole Unix seconds, rounding toward minus infinity."""
    return F.floor(F.unix_micros(col_or_name(ts)) / F.lit(1_000_000)).cast("long")


def year_text(title: Column | str) -> Column:
    """Up to four characters just before the last character of a raw title."""
    return F.substring(col_or_name(title), -5, 4)


def strip_year(title: Column | str) -> Column:
    """The raw title without its last six characters; empty when shorter."""
    t = col_or_name(title)
    return F.substring(t, F.lit(1), F.greatest(F.length(t) - F.lit(6), F.lit(0)))


def parse_year(text: Column | str) -> Column:
    """Year text with spaces trimmed, read as a base-10 integer, else null."""
    trimmed = F.btrim(col_or_name(text), F.lit(" "))
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("int"))


def split_pipes(genres: Column | str) -> Column:
    """Pieces of a genre string at every '|', in order, untrimmed; [] for null."""
    g = col_or_name(genres)
    return F.coalesce(F.split(g, r"\|", -1), F.array().cast("array<string>"))


def normal_kind(kind: Column | str) -> Column:
    """A request kind trimmed of white space and lower-cased."""
    return F.lower(F.trim(col_or_name(kind)))


def wanted_count(n_recs: Column | str, default: int, cap: int = 100) -> Column:
    """The requested list length when it lies in 1..cap, else the default."""
    n = col_or_name(n_recs)
    return F.when(n.between(1, cap), n).otherwise(F.lit(default)).cast("int")


def cosine_distance(a: Column | str, b: Column | str) -> Column:
    """1 - a.b / (|a| |b|), and 1 when either vector is all zero."""
    a, b = col_or_name(a), col_or_name(b)
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    na = F.aggregate(a, F.lit(0.0), lambda s, x: s + x * x)
    nb = F.aggregate(b, F.lit(0.0), lambda s, x: s + x * x)
    return F.when((na == 0) | (nb == 0), F.lit(1.0)).otherwise(
        F.lit(1.0) - dot / (F.sqrt(na) * F.sqrt(nb)))
