"""Sampling a corpus so that its sources, languages and topics reach target shares.

Token counts are summed per cell (source, language, topic).  Iterative proportional
fitting then rakes the cells' weights to one set of target shares after another until
all hold at once.  A weight is the probability with which a document of the cell is kept,
decided by a hash of the document, so that a rerun keeps the same ones.  The weights keep
a stated share of all tokens: cells too small for their target are kept whole, and the
others are raked around them.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendero.llm.common import stored, text_or_empty
from tendero.operators.spread import join_spread

log = logging.getLogger(__name__)

#: Bytes of text that make up a token on average, for estimates before tokenizing.
BYTES_PER_TOKEN = 4


def estimated_tokens(text: Column) -> Column:
    """Tokens of a text by its length in bytes; at least one."""
    return F.greatest(F.lit(1), F.ceil(F.octet_length(text_or_empty(text)) / BYTES_PER_TOKEN)
                      ).cast("long")


def text_topic(text: Column) -> Column:
    """A coarse topic from telltale words: ``legal``, ``contact``, ``markup`` or ``general``."""
    text = text_or_empty(text)
    return (F.when(text.contains("licensed under") | text.contains("Copyright"), "legal")
            .when(text.contains("@") | text.contains("http"), "contact")
            .when(text.contains("</") | text.contains(" | "), "markup")
            .otherwise("general"))


def tempered_shares(cells: DataFrame, margin: str, temperature: float) -> DataFrame:
    """Target shares in proportion to tokens ** temperature: below 1 lifts small values."""
    total = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens"))
    raised = total.select(margin, F.pow("tokens", F.lit(temperature)).alias("raised"))
    norm = raised.agg(F.sum("raised")).first()[0] or 1.0
    return raised.select(margin, (F.col("raised") / F.lit(norm)).alias("share"))


def reachable_shares(cells: DataFrame, margin: str, wanted: DataFrame,
                     keep_share: float) -> DataFrame:
    """``wanted`` shares of the ``keep_share`` of all tokens, none above what there is.

    What values with too few tokens fall short of goes to the others in proportion.
    """
    total = float(cells.agg(F.sum("tokens")).first()[0] or 1)
    room = F.sum("tokens") / F.lit(keep_share * total)
    shares = stored(cells.groupBy(margin).agg(room.alias("room")).join(wanted, margin),
                    "mixing-shares")
    level = 1.0
    while True:  # each round finds more values that are kept whole, or ends
        whole = F.col("room") <= F.col("share") * level
        taken, left = shares.agg(F.sum(F.when(whole, F.col("room"))),
                                 F.sum(F.when(~whole, F.col("share")))).first()
        raised = (1 - (taken or 0.0)) / left if left else level
        if raised <= level * (1 + 1e-9):
            return shares.select(margin, F.least("room", F.col("share") * level).alias("share"))
        level = raised


def shortfall(weights: DataFrame, margin: str, wanted: DataFrame) -> float:
    """The part of the kept tokens by which values of ``margin`` miss their ``wanted`` shares."""
    kept = weights.groupBy(margin).agg(F.sum(F.col("tokens") * F.col("weight")).alias("kept"))
    total = kept.agg(F.sum("kept")).first()[0] or 1.0
    missing = F.greatest(F.lit(0.0), F.col("share") - F.col("kept") / F.lit(total))
    return kept.join(wanted, margin).agg(F.sum(missing)).first()[0] or 0.0


def raked_weights(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.002,
                  max_rounds: int = 20, keep_share: float = 1.0,
                  most: float = float("inf")) -> DataFrame:
    """``cells`` plus ``weight``, by which to multiply tokens so that all margins fit.

    ``targets`` maps a column of ``cells`` to a table of its values and their
    ``share`` of the tokens kept, which are ``keep_share`` of all.  No weight exceeds
    ``most``.  Values without a target get weight 0.  The rounds end once no margin is
    further than ``tolerance`` (a share of all tokens) from its target.  Targets that
    contradict each other have no exact solution; the weights after ``max_rounds``
    then stand.
    """
    fitted = cells.withColumn("weight", F.lit(1.0))
    for margin, shares in targets.items():
        fitted = fitted.join(shares.withColumnRenamed("share", f"_to_{margin}"), margin, "left")
    fitted = stored(fitted.fillna(0.0, [f"_to_{m}" for m in targets]), "mixing-cells")
    total = float(cells.agg(F.sum("tokens")).first()[0] or 0) * keep_share
    for _ in range(max_rounds):
        fitted = fitted.withColumn("_gap", F.lit(0.0))
        for margin in targets:
            goal = F.col(f"_to_{margin}") * total
            fitted = fitted.withColumn("_now", F.sum(F.col("tokens") * F.col("weight")).over(
                Window.partitionBy(margin))).withColumns({
                    "weight": F.when(F.col("_now") > 0, F.least(
                        F.lit(most), F.col("weight") * goal / F.col("_now"))).otherwise(0.0),
                    "_gap": F.greatest("_gap", F.abs(F.col("_now") - goal))})
        fitted = stored(fitted.drop("_now"), "mixing-cells")
        if (fitted.agg(F.max("_gap")).first()[0] or 0.0) <= tolerance * total:
            break
    return fitted.drop("_gap", *[f"_to_{m}" for m in targets])


def mix_to_targets(docs: DataFrame, temperatures: dict[str, float], seed: int = 17,
                   id_column: str = "doc_id", text_column: str = "text",
                   keep_share: float = 0.7) -> DataFrame:
    """``docs`` plus ``topic``, ``tokens``, ``keep_probability`` and ``kept``.

    ``temperatures`` gives, for each margin (columns of ``docs``, or ``topic``), the
    power to which its natural token shares are raised to get the target shares.  About
    ``keep_share`` of all tokens are kept; the more, the more cells are too small for
    their target.  Those are kept whole.  The log tells how much is kept and by how much
    each margin misses its targets.
    A null source, language or topic is a value of its own (an empty string).  Rows
    that repeat id and text are kept or left together.  Existing columns with the
    names of the new ones are replaced.
    """
    margins = list(temperatures)
    known = docs.withColumns({"topic": text_topic(F.col(text_column)),
                              "tokens": estimated_tokens(F.col(text_column))})
    keys = {f"_cell_{m}": F.coalesce(F.col(m).cast("string"), F.lit("")) for m in margins}
    known = known.withColumns(keys)
    cells = stored(known.groupBy(*keys).agg(
        F.sum("tokens").alias("tokens"), F.count("*").alias("documents")), "mixing-margins")
    wanted = {f"_cell_{m}": tempered_shares(cells, f"_cell_{m}", t)
              for m, t in temperatures.items()}
    weights = raked_weights(cells, {m: reachable_shares(cells, m, shares, keep_share)
                                    for m, shares in wanted.items()},
                            keep_share=keep_share, most=1.0)
    kept = weights.agg(*[F.sum(F.col(c) * F.col("weight")) / F.sum(c)
                         for c in ("tokens", "documents")]).first()
    log.info("mix keeps %.1f %% of tokens, %.1f %% of documents; short of targets by %s",
             *[100 * (share or 0.0) for share in kept],
             {m: round(shortfall(weights, f"_cell_{m}", wanted[f"_cell_{m}"]), 4)
              for m in margins})
    chances = stored(weights.select(*keys, "documents", F.col("weight").alias("keep_probability")),
                     "mixing-probabilities")
    draw = F.pmod(F.xxhash64(F.lit(seed), id_column, text_column), F.lit(1 << 30)) / (1 << 30)
    known = known.drop("keep_probability", "kept").withColumn("_draw", draw)
    return (join_spread(known, chances, list(keys), "documents", "_draw")
            .withColumn("kept", F.col("_draw") < F.col("keep_probability"))
            .drop("_draw", *keys))
