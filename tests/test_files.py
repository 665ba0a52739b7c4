"""CSV readers and writers on files written here."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from lendflow.schemas import CALL_COLUMNS
from lendflow.session import scratch_dir
from lendflow.sources.files import read_csv, read_csv_text, write_csv

SCHEMA = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])


def _write(path, text):
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/part-0.csv", "w", encoding="utf-8") as f:
        f.write(text)


def test_explicit_schema_binds_by_header_name(spark, workdir):
    _write(f"{workdir}/ok", "a,b\n1,x\n")
    assert [tuple(r) for r in read_csv(spark, f"{workdir}/ok", SCHEMA).collect()] == [(1, "x")]
    _write(f"{workdir}/swapped", "b,a\nx,1\n")
    with pytest.raises(Exception):
        read_csv(spark, f"{workdir}/swapped", SCHEMA).collect()


def test_text_reader_picks_columns_by_header_and_keeps_padding(spark, workdir):
    values = {
        "call_id": "c1", "call_time": "2026-5-7T9:3:1Z", "client_id": "client_1",
        "region_code": " RG ", "campaign_type": "cash_loan", "call_status": "answered",
        "client_response": "callback", "duration_sec": " 12 ", "follow_up_required": "true",
    }
    order = list(reversed(CALL_COLUMNS))
    _write(f"{workdir}/calls", ",".join(order) + "\n" + ",".join(values[c] for c in order) + "\n")
    df = read_csv_text(spark, f"{workdir}/calls", CALL_COLUMNS)
    r = df.first()
    assert df.columns == CALL_COLUMNS
    assert r.call_id == "c1" and r.region_code == " RG " and r.duration_sec == " 12 "
    with pytest.raises(ValueError):
        read_csv_text(spark, f"{workdir}/calls", CALL_COLUMNS + ["missing"])


def test_written_csv_keeps_quotes_padding_and_empty_strings(spark, workdir):
    # Awkward text made up for the test.
    rows = [("a\\b", ' "q", r '), ("", None), ("  ", "é")]
    df = spark.createDataFrame(rows, "x string, y string")
    write_csv(df, f"{workdir}/out")
    write_csv(df, f"{workdir}/out")  # a rerun replaces the output
    back = read_csv(spark, f"{workdir}/out")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_scratch_dirs_are_unique_and_under_the_shared_folder(spark):
    a, b = scratch_dir(spark, "job"), scratch_dir(spark, "job")
    assert a != b
    assert a.startswith(spark.sparkContext.getCheckpointDir().rstrip("/"))
