"""The user's exclusion list, folded from a log of report edits.

Edits arrive out of order (a user's action may be logged weeks late), so the set is always
computed by edit time, ties by edit id, never by arrival: a ``restore_all`` empties the set
and every later ``delete`` adds its symbol.  The latest restore is a single value, computed
as a scalar subquery, so no edit is ever joined against another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equisift.functions.text import non_empty, to_symbol

DELETE = "delete"
RESTORE_ALL = "restore_all"


def normalized_edits(edits: DataFrame, after=None, at=None) -> DataFrame:
    """Edits with ``after < edited_at <= at``, symbol normalised."""
    e = edits.select(
        "edit_id",
        "edited_at",
        "action",
        to_symbol("symbol").alias("symbol"),
    )
    if after is not None:
        e = e.where(F.col("edited_at") > F.lit(after).cast("timestamp"))
    if at is not None:
        e = e.where(F.col("edited_at") <= F.lit(at).cast("timestamp"))
    return e


def _edit_key():
    return F.struct("edited_at", "edit_id")


def last_restore(e: DataFrame):
    """The edit time and id of the latest restore, as one value; null without one."""
    return e.where(F.col("action") == RESTORE_ALL).select(F.max(_edit_key())).scalar()


def _deletes_after(e: DataFrame, restore) -> DataFrame:
    deletes = e.where((F.col("action") == DELETE) & non_empty("symbol"))
    return deletes.where(restore.isNull() | (_edit_key() > restore))


def exclusion_set(edits: DataFrame, at=None) -> DataFrame:
    """(symbol, excluded_at, n_deletes) after applying every edit up to ``at``."""
    e = normalized_edits(edits, at=at)
    return (
        _deletes_after(e, last_restore(e))
        .groupBy("symbol")
        .agg(F.min("edited_at").alias("excluded_at"), F.count(F.lit(1)).cast("long").alias("n_deletes"))
    )


def update_exclusions(edits: DataFrame, before, at, reset: bool = False, prior: DataFrame | None = None) -> DataFrame:
    """Apply the edits with ``before < edited_at <= at`` to the set as of ``before``.

    ``prior`` is the stored set (symbol column); by default it is rebuilt from the log.
    ``reset`` empties the set before the batch.
    """
    if prior is None:
        prior = exclusion_set(edits, at=before)
    batch = normalized_edits(edits, after=before, at=at)
    restore = last_restore(batch)
    added = _deletes_after(batch, restore).select("symbol")
    kept = prior.select("symbol").where(F.lit(not reset) & restore.isNull())
    return kept.unionByName(added).distinct()
