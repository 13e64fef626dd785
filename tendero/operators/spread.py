"""Joining rows to a table of their keys when a few keys hold many of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_spread(rows: DataFrame, lookup: DataFrame, keys: list[str], weight: str,
                spread: str, hot_keys: int = 1000, large: bool = False) -> DataFrame:
    """Left join of ``rows`` to ``lookup`` in which no task gets a hot key's rows alone.

    ``lookup`` is a stored table, unique by ``keys``, whose column ``weight``
    counts the rows of each key.  Keys with more than one in ``hot_keys`` of all
    rows are, by that count, fewer than ``hot_keys``; they are broadcast, and
    their rows are then dealt out by ``spread``.  All others meet in an
    ordinary join.  Keys must not be null.  Say ``large`` if ``lookup`` grows with
    ``rows``: the driver then never gathers it, however small its files are.
    """
    total = lookup.agg(F.sum(weight)).first()[0] or 0
    values = [c for c in lookup.columns if c not in keys and c != weight]
    is_hot = F.col(weight) * hot_keys > F.lit(total)
    found = F.struct(*values)
    hot = lookup.where(is_hot).select(*keys, found.alias("_hot"))
    cold = lookup.where(~is_hot).select(*keys, F.lit(0).alias("_deal"), found.alias("_cold"))
    if large:
        cold = cold.hint("merge")
    dealt = rows.join(F.broadcast(hot), keys, "left").withColumn(
        "_deal", F.when(F.col("_hot").isNull(), 0).otherwise(
            1 + F.pmod(F.xxhash64(spread), F.lit(1_000_000)).cast("int")))
    joined = dealt.join(cold, [*keys, "_deal"], "left").withColumn(
        "_hot", F.coalesce("_hot", "_cold"))
    return joined.select(*rows.columns, *[F.col("_hot")[v].alias(v) for v in values])
