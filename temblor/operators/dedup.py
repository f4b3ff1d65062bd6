"""Choosing one row per id, and keeping only ids that are not stored yet.

``first_copy`` is an aggregation (the minimum of an ordering struct), not a window: partial
aggregation reduces the copies of an id inside every map task before the shuffle, so an id
with millions of copies costs one row per task, not one giant sorted group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Above this many incoming ids (about 50 MB of broadcast keys), the insert-if-absent check
# shuffles both sides instead of broadcasting the incoming ids to the stored-table scan.
BROADCAST_ID_LIMIT = 1_000_000


def asc_nulls_last(c: str | Column) -> list[Column]:
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNull(), col]


def first_copy(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per non-null ``key``: the row whose ``order`` tuple is smallest.

    ``order`` is a list of sort expressions, ascending; use ``asc_nulls_last`` for nulls last.
    Rows still tied on the whole order resolve to the smallest full row, so the choice is
    deterministic.
    """
    cols = df.columns
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                    F.struct(*cols).alias("_row"))
    best = (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.min(rank).alias("_best")))
    return best.select(*[F.col(f"_best._row.{c}").alias(c) for c in cols])


def stored_hits(stored: DataFrame, incoming_ids: DataFrame, key: str = "id") -> DataFrame:
    """Distinct incoming ids that the stored table already holds.

    The incoming ids are broadcast and the stored column is scanned once in place: the
    history is never shuffled. Call only with a size-checked ``incoming_ids``.
    """
    return (stored.select(key).where(F.col(key).isNotNull())
            .join(F.broadcast(incoming_ids), key, "left_semi").distinct())


def drop_stored(incoming: DataFrame, stored: DataFrame, key: str = "id",
                n_incoming_ids: int | None = None) -> DataFrame:
    """Rows of ``incoming`` whose key equals no non-null stored key (null keys are kept).

    ``stored`` is any DataFrame with the key column (copies are fine). When the number of
    distinct incoming ids is known and at most ``BROADCAST_ID_LIMIT``, the ids are broadcast
    to a semi-join over the stored column and the few hits are broadcast back to an
    anti-join. Otherwise both sides are shuffled by key in a plain anti-join (a backfill), whose
    inputs come straight from their shuffles, so that adaptive execution can split a hot key.
    Null keys take no part in it.
    """
    if n_incoming_ids is not None and n_incoming_ids <= BROADCAST_ID_LIMIT:
        ids = incoming.select(key).where(F.col(key).isNotNull()).distinct()
        hits = stored_hits(stored, ids, key)
        return incoming.join(F.broadcast(hits), key, "left_anti").select(*incoming.columns)
    known = stored.select(key).where(F.col(key).isNotNull())
    new = incoming.where(F.col(key).isNotNull()).join(known, key, "left_anti")
    return new.select(*incoming.columns).union(incoming.where(F.col(key).isNull()))
