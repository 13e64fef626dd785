"""Exact decimal arithmetic for costs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trunc_quotient(amount: str | Column, quantity: str | Column) -> Column:
    """``amount / quantity`` truncated toward zero, as a bigint.

    Decimal ``div`` is exact, so 0.3 / 0.1 gives 3 and -3.5 / 1 gives -3, where
    a rounded decimal quotient cast to an integer could be off by one.  A null
    or zero quantity gives null instead of an error.
    """
    safe = F.when(_col(quantity) != 0, _col(quantity))
    return F.call_function("div", _col(amount), safe)


def quotient(amount: str | Column, quantity: str | Column) -> Column:
    """``amount / quantity`` as a double, null when the quantity is null or zero."""
    safe = F.when(_col(quantity) != 0, _col(quantity))
    return _col(amount).cast("double") / safe.cast("double")
