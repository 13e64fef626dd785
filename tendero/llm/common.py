"""Small helpers that the corpus operators share."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.session import work_dir

#: The ASCII white space that separates words and is stripped from lines.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty(text: str | Column) -> Column:
    """The text, with null read as the empty string."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only; pure ASCII texts take Spark's much faster ``lower``."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to the shared work folder and reads it back.

    This cuts the lineage, so a lost executor costs only the step at hand, and
    it gives the planner the table's true size for its choice of join.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
