"""Text expressions and small plan helpers shared by the corpus operators.

A word is a maximal run of characters other than the six ASCII white-space
characters; texts are never normalised unless an operator says so.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratinglens.session import materialize

WHITE_SPACE = " \t\n\x0b\f\r"
MAX_BROADCAST_IDS = 1_000_000
GAP = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null and blank texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def shingle(ws: Column, first: Column, i: Column, size: int) -> Column:
    """The ``size`` words from position ``i`` joined by spaces; ``first`` is word ``i``."""
    return F.concat_ws(" ", first, *(F.get(ws, i + k) for k in range(1, size)))


def broadcast_below(df: DataFrame, n_rows: int, limit: int) -> DataFrame:
    """Hint a broadcast only when the counted rows stay under ``limit``; else leave the join to Spark."""
    return F.broadcast(df) if n_rows <= limit else df


def drop_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in the one column of ``ids``; a null there drops null ids.

    Up to MAX_BROADCAST_IDS ids are broadcast, so the texts are not shuffled; more
    are left to a shuffle join.
    """
    ids = materialize(ids.toDF("dropped_id").distinct(), "dropped")
    return docs.join(broadcast_below(ids, ids.count(), MAX_BROADCAST_IDS),
                     docs["doc_id"].eqNullSafe(ids["dropped_id"]), "left_anti")


def bounded_sample(df: DataFrame, key: str | Column, bound: int) -> DataFrame:
    """About ``bound`` rows chosen by a hash of ``key``, the same ones on every run; all rows if fewer."""
    every = -(-df.count() // bound) or 1
    return df if every == 1 else df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(every)) == 0)
