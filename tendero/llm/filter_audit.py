"""How filters work together: what each one removes in every order they could run in.

The sets of filters already applied form a lattice, and an order is a path through it
from the empty to the full set.  Rows are counted once by the filters they fail; each
edge of the lattice then says what one filter removes after a given set of others.
Counting the paths that reach an edge and those that leave it gives the number of
orders that take it, and so a filter's Shapley value (its removals summed over all
orders) without going through them; the steps of single orders are read from the same
edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def path_counts(filters: int) -> tuple[list[int], list[int]]:
    """For every set of applied filters (as bits): the paths that reach it and that leave it."""
    full = (1 << filters) - 1
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for state in range(full + 1):
        for bit in (1 << f for f in range(filters)):
            if not state & bit:
                reaching[state | bit] += reaching[state]
    for state in range(full, -1, -1):
        for bit in (1 << f for f in range(filters)):
            if state & bit:
                leaving[state ^ bit] += leaving[state]
    return reaching, leaving


def failed_filters(failures: Sequence[Column]) -> Column:
    """The filters a row fails, as bits; a condition that is null counts as passed."""
    return sum((F.when(fails, 1 << f).otherwise(0) for f, fails in enumerate(failures)), F.lit(0))


def lattice_edges(rows: DataFrame, filters: int, part: str = "part", fails: str = "fails",
                  losses: Sequence[str] = ()) -> DataFrame:
    """One row per part, set of applied filters (``state``) and next ``filter``.

    ``kept`` rows remain after it, ``removed`` go here, ``redundant`` fail it but went
    earlier, ``unique_fails`` fail nothing else.  For each boolean column in ``losses``
    a column of its name counts the removed rows that have it.  ``shapley`` is the
    filter's ``removed``, summed over all orders.  Parts are told apart null-safely; an
    empty table has no parts and gives no rows.  At most 32 combinations of failures a
    part (for five filters) leave the tasks that read the rows.
    """
    reaching, leaving = path_counts(filters)
    edges = F.array(*[
        F.struct(F.lit(state).alias("state"), F.lit(f).alias("filter"),
                 F.lit(reaching[state] * leaving[state | 1 << f]).alias("orders"))
        for state in range(1 << filters) for f in range(filters) if not state >> f & 1])
    counted = rows.groupBy(part, fails).agg(
        F.count("*").alias("_n"), *[F.count_if(name).alias(name) for name in losses])
    met = counted.withColumn("_edge", F.explode(edges)).select(
        "*", "_edge.*", F.expr("shiftleft(1, _edge.filter)").alias("_bit"))
    failing = F.col(fails).bitwiseAND(F.col("_bit")) != 0
    gone = F.col(fails).bitwiseAND(F.col("state")) != 0

    def total(condition: Column, amount: str = "_n") -> Column:
        return F.sum(F.when(condition, F.col(amount)).otherwise(0))

    out = met.groupBy(part, "state", "filter", "orders").agg(
        total(~gone & ~failing).alias("kept"), total(~gone & failing).alias("removed"),
        total(gone & failing).alias("redundant"),
        total(F.col(fails) == F.col("_bit")).alias("unique_fails"),
        *[total(~gone & failing, name).alias(name) for name in losses])
    own = Window.partitionBy(part, "filter")  # 2 ** (filters - 1) rows each
    return out.withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(own))


def order_steps(edges: DataFrame, names: str) -> DataFrame:
    """``edges`` as the steps (from 1) of every ``filter_order`` of the filters ``names``.

    A filter's name is one character.  The list of orders depends on the number of
    filters only: five have 120.
    """
    steps = [("".join(names[f] for f in order), at + 1, sum(1 << f for f in order[:at]), f)
             for order in permutations(range(len(names))) for at, f in enumerate(order)]
    taken = edges.sparkSession.createDataFrame(
        steps, "filter_order string, step int, state int, filter int")
    return edges.join(F.broadcast(taken), ["state", "filter"])
