"""Versioned table folders: commits, failed writes and replayed versions."""

from __future__ import annotations

import pytest

from lendflow.sources.versioned import VersionedTable


def test_versions_advance_and_reads_see_the_latest(spark, workdir):
    table = VersionedTable(f"{workdir}/t")
    assert table.latest_version(spark) is None
    with pytest.raises(FileNotFoundError):
        table.read(spark)
    assert table.commit(spark, spark.range(3)) == 1
    assert table.commit(spark, spark.range(5)) == 2
    assert table.read(spark).count() == 5
    assert table.read(spark, 1).count() == 3
    assert table.latest_version(spark, before=2) == 1


def test_failed_write_leaves_the_earlier_version_current(spark, workdir):
    table = VersionedTable(f"{workdir}/t")
    table.commit(spark, spark.range(3))
    # A division by zero under ANSI mode fails the write of version 2 part-way.
    broken = spark.range(10).selectExpr("id", "1 / (id - 7) AS x")
    with pytest.raises(Exception):
        table.commit(spark, broken)
    assert table.versions(spark) == [1]
    assert table.read(spark).count() == 3


def test_rewriting_a_version_is_idempotent(spark, workdir):
    table = VersionedTable(f"{workdir}/t")
    table.commit(spark, spark.range(3), version=1)
    table.commit(spark, spark.range(4), version=2)
    table.commit(spark, spark.range(4), version=2)
    assert table.versions(spark) == [1, 2]
    assert table.read(spark).count() == 4


def test_empty_table_with_a_schema(spark, workdir):
    table = VersionedTable(f"{workdir}/t", spark.range(1).schema)
    assert table.read(spark).count() == 0
