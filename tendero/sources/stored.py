"""Stored line tables (Parquet) and their CSV exports.

A line table is keyed by (doc_id, line_no) and written clustered by doc_id, so
Parquet row-group statistics let a later load read only the id range it
touches.  CSV exports carry the downstream layout exactly: a header, the
documented column order, double quotes doubled, padding kept, and an empty
string told apart from a null.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tendero.schemas import struct_of

# Options that make Spark's CSV writer and reader agree value for value with a
# plain RFC 4180 reader: doubled quotes, no trimming, quoted empty strings.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "lineSep": "\n",
}
# Stands for a quoted empty string while reading, which tells it from a null.
EMPTY_MARK = "\u0001empty\u0001"
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": EMPTY_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_line_table(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a line table clustered by (doc_id, line_no)."""
    write_ranged_lines(lines.repartitionByRange("doc_id"), path, mode)


def write_ranged_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write lines that lie in ranges of doc_id already, clustered by (doc_id, line_no)."""
    lines.sortWithinPartitions("doc_id", "line_no").write.mode(mode).parquet(path)


def read_line_table(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).parquet(path)


def read_line_table_or_none(spark: SparkSession, path: str, ddl: str) -> DataFrame | None:
    """The stored table at ``path``, or None when no table has been written there."""
    try:
        df = spark.read.schema(ddl).parquet(path)
        df.limit(0).collect()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    return df


def export_csv(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write ``columns`` of ``df`` as CSV with a header, no index column."""
    df.select(*columns).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def import_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export back with a declared schema; a header mismatch fails."""
    s = struct_of(schema) if isinstance(schema, str) else schema
    rows = spark.read.options(**CSV_READ_OPTIONS).schema(s).csv(path)
    return rows.withColumns({
        f.name: F.when(F.col(f"`{f.name}`") == EMPTY_MARK, "").otherwise(F.col(f"`{f.name}`"))
        for f in s.fields if f.dataType.typeName() == "string"})
