"""Key-based operators: keep the newest row per key, upsert, latest snapshot, orphans.

Keeping one row per key is an aggregate, not a window: the survivor is the
greatest ``struct(newest columns..., every other column...)`` per key. The
aggregate runs a partial step inside each map task before the shuffle, so a
key holding a large share of the rows is reduced to one row per task rather
than shuffled and sorted whole in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INGEST_TS = "_ingest_ts"
_WINNER = "__winner"


def latest_per_key(df: DataFrame, keys: Sequence[str], newest: Sequence[str] = (INGEST_TS,)) -> DataFrame:
    """One row per key: the greatest ``newest`` values first (NULLs last), ties broken by value.

    Rows that tie on ``newest`` are ranked by their other columns in column
    order, greatest first and NULLs last, so the survivor is the same
    whatever the input order or partitioning.
    """
    used = set(keys)
    ranked = [c for c in newest if c not in used]
    rest = [c for c in df.columns if c not in used and c not in ranked]
    winner = F.max(F.struct(*[F.col(c) for c in ranked + rest])).alias(_WINNER)
    out = df.groupBy(*keys).agg(winner)
    return out.select(*[F.col(k) for k in keys], *[F.col(f"{_WINNER}.{c}").alias(c) for c in ranked + rest]).select(
        *df.columns
    )


def upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge a batch holding one row per key into ``target``.

    Matched rows are replaced whole, new keys are inserted and no row is
    deleted. Keys match with ``=``, as a merge does. ``target`` of None means
    the table does not exist yet and the batch creates it.
    """
    if target is None:
        return batch
    kept = target.join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def newest_wins_merge(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert that keeps, per key, the row with the newest ``_ingest_ts`` across target and batch.

    Applied in arrival order it equals ``upsert``; it also makes a replayed or
    out-of-order batch harmless, which streaming restarts need.
    """
    if target is None:
        return latest_per_key(batch, keys)
    both = target.unionByName(batch, allowMissingColumns=True)
    return latest_per_key(both, keys)


def latest_snapshot(df: DataFrame, entity: Sequence[str], as_of: str) -> DataFrame:
    """Per entity, the row with the greatest ``as_of`` value (ties broken by value)."""
    return latest_per_key(df, entity, [as_of])


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose ``key`` is NULL or matches no parent row."""
    return child.join(parent.select(key).where(F.col(key).isNotNull()), key, "left_anti")
