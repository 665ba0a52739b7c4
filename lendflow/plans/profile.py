"""The profile of the raw tables that is written before the jobs run."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from lendflow.operators.profile import profile_columns
from lendflow.sources.files import write_parquet


def write_profile(tables: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Profile every column of the named tables into ``out``, replacing the earlier profile."""
    profiles = [profile_columns(table, name) for name, table in tables.items()]
    profile = reduce(DataFrame.unionByName, profiles)
    write_parquet(profile, out)
    return profile.sparkSession.read.parquet(out)
