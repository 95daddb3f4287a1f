"""Keyed upserts under a total "winning row" order.

A current table keeps, per key, the row that is greatest under a fixed ordering of its columns. Taking
the greatest is associative, commutative and idempotent, so merging a change log in one pass, batch by
batch in any order, or twice, always gives the same table. ``groupBy(key).agg(max(struct(...)))``
aggregates partially before the shuffle, so a hot key is combined map-side instead of in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column | str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row whose ``order`` tuple is greatest (NULLs lowest, strings by code point).

    ``order`` lists the comparison columns from most to least significant; ``columns`` are the columns
    returned besides the key, taken unchanged from the winning row.
    """
    columns = [c for c in (columns or df.columns) if c != key]
    # A column that is compared as it is stands in the struct once: texts make up most of what is sorted and sent.
    names = [c if isinstance(c, str) and c in columns else f"_o{i}" for i, c in enumerate(order)]
    ranked = F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(name) for c, name in zip(order, names)],
                      *[F.col(c) for c in columns if c not in names])
    winner = df.groupBy(key).agg(F.max(ranked).alias("_w"))
    return winner.select(key, *[F.col(f"_w.{c}").alias(c) for c in columns])


def upsert(current: DataFrame, batch: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """Merge ``batch`` into ``current`` keyed by ``key``; the greater row under ``order`` wins."""
    return latest_per_key(current.unionByName(batch.select(*current.columns)), key, order, current.columns)
