"""File sources and sinks. Paths go to Spark untouched, so any Hadoop filesystem works."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Microsecond timestamps with an explicit offset: nothing is lost in a CSV round trip.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# CSV options under which text survives a round trip: quotes escape quotes, padding is kept,
# NULL is an empty unquoted field and the empty string a quoted one ("").
_LOSSLESS_CSV = {
    "header": "true",
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
}


# Readers map only an unquoted empty field to NULL. Spark would also turn any field equal to
# its nullValue into NULL, and "" unquotes to the empty string, so nullValue is set to a
# control character that exported text does not contain.
_READ_NULL_VALUE = "\u0000"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """CSV with a header. Without a schema the types are inferred, which costs one extra pass.

    With a schema, a header whose names differ from it fails instead of binding by position.
    ``multiline`` allows quoted newlines but stops files from being split, so it is opt-in.
    """
    reader = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("nullValue", _READ_NULL_VALUE)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("multiLine", str(multiline).lower())
    )
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def read_csv_text(
    spark: SparkSession, path: str, columns: Sequence[str], multiline: bool = False
) -> DataFrame:
    """CSV with a header, every column as text, picked by header name.

    Padding is kept; a quoted empty field is the empty string, an unquoted one NULL.
    ``multiline`` as in ``read_csv``.
    """
    df = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("nullValue", _READ_NULL_VALUE)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("inferSchema", "false")
        .option("multiLine", str(multiline).lower())
        .csv(path)
    )
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"CSV header lacks columns {missing}: {path}")
    return df.select(*columns)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write Parquet, replacing earlier output at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str, timestamp_format: str | None = None) -> None:
    """Write CSV files with a header, replacing earlier output, without losing text."""
    options = dict(_LOSSLESS_CSV)
    if timestamp_format:
        options["timestampFormat"] = timestamp_format
    df.write.mode("overwrite").options(**options).csv(path)


def literal_rows(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType) -> DataFrame:
    """A small table of typed literal rows, e.g. hand-written corrections.

    Times without a zone are UTC, whatever zone the driver runs in.
    """

    def in_utc(value: object) -> object:
        naive = isinstance(value, dt.datetime) and value.tzinfo is None
        return value.replace(tzinfo=dt.UTC) if naive else value

    return spark.createDataFrame([tuple(map(in_utc, row)) for row in rows], schema)
