"""Column expressions shared by the jobs; all are built-in Spark functions."""

from tendero.functions.money import quotient, trunc_quotient
from tendero.functions.labels import DEFAULT_SELLER, seller_or_default, month_of

__all__ = [
    "quotient", "trunc_quotient",
    
    "DEFAULT_SELLER", "seller_or_default", "month_of",
]
