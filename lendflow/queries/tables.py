"""Access to the raw tables kept as one Parquet file or folder per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendflow.session import use_utc


def raw_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` stored at ``<tables_dir>/<name>.parquet``; the session runs in UTC."""
    use_utc(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_table_glob(tables_dir: str, name: str) -> str:
    """A glob naming the same table, as a streaming file source needs (it lists, not opens)."""
    return f"{tables_dir.rstrip('/')}/{name}*.parquet"
