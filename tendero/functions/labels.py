"""Labels and calendar keys used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label the sales load writes when an invoice has no seller at all.
DEFAULT_SELLER = "No se ha registrado un vendedor"


def seller_or_default(seller: str | Column = "seller", default: str = DEFAULT_SELLER) -> Column:
    """The seller's name, or ``default`` when the seller object itself is null.

    A present seller with a null name stays null: only a missing seller gets
    the label, so this is not ``coalesce``.
    """
    s = F.col(seller) if isinstance(seller, str) else seller
    return F.when(s.isNull(), F.lit(default)).otherwise(s.getField("name"))


def month_of(date: str | Column) -> Column:
    """Calendar month as ``yyyy-MM`` text."""
    d = F.col(date) if isinstance(date, str) else date
    return F.date_format(d, "yyyy-MM")
