"""A table folder that changes only by adding complete versions.

Parquet has no atomic overwrite, and overwriting a path the same plan reads destroys it. A
keyed table is therefore a folder of immutable versions, ``version-00000001`` and so on, plus
a ``_commits`` folder with one small marker file per committed version. A version becomes
current only when its marker is created after its files were written, so a failed or
interrupted write leaves the earlier version current. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lendflow.sources import fs

_MARKER = "committed-"


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table folder; with a ``schema``, a table with no version reads as empty."""

    root: str
    schema: T.StructType | None = None

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def path(self, version: int) -> str:
        return f"{self.root}/version-{version:08d}"

    def versions(self, spark: SparkSession) -> list[int]:
        """Committed versions, oldest first."""
        names = fs.child_names(spark, self._log)
        return sorted(int(n[len(_MARKER):]) for n in names if n.startswith(_MARKER))

    def latest_version(self, spark: SparkSession, before: int | None = None) -> int | None:
        """The newest committed version, optionally only among versions below ``before``."""
        found = [v for v in self.versions(spark) if before is None or v < before]
        return found[-1] if found else None

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        version = self.latest_version(spark) if version is None else version
        if version is None:
            if self.schema is not None:
                return spark.createDataFrame([], self.schema)
            raise FileNotFoundError(f"no committed version in {self.root}")
        return spark.read.parquet(self.path(version))

    def commit(
        self, spark: SparkSession, df: DataFrame, version: int | None = None, operation: str = ""
    ) -> int:
        """Write ``df`` as a version (by default the next one) and then make it current.

        Rewriting the same version number is allowed, so that a retried step is idempotent.
        """
        if version is None:
            latest = self.latest_version(spark)
            version = 1 if latest is None else latest + 1
        df.write.mode("overwrite").parquet(self.path(version))
        note = {"operation": operation, "committed_at": dt.datetime.now(dt.UTC).isoformat()}
        fs.write_marker(spark, f"{self._log}/{_MARKER}{version:08d}", json.dumps(note))
        return version
