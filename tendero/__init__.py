"""tendero: Spark jobs for a shop's sales, purchasing and inventory records.

The library turns the documents an accounting API serves (sales invoices,
supplier bills and catalog items) into line-level tables, keeps those tables
current with rerun-safe incremental loads, and reports per product the stock,
usual supplier, weighted average cost and latest purchase price.  Every job is
a DataFrame plan: Catalyst prunes and pushes down, shuffles happen on the
grouping or join keys, and hot keys are pre-aggregated before any shuffle.
"""

__version__ = "0.1.0"
