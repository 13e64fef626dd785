"""The jobs.  Each takes ``(spark, tables)``, where ``tables`` is a folder of
landed Parquet tables, and returns a DataFrame."""
