"""Parquet tables that change part by part while others read them.

New rows of a part go to a new folder.  Then one small table of the folders in
use is written as the next version, and readers take the newest complete
version.  So they see a change whole or not at all, and an interrupted write
leaves the table as it was.  Folders of older versions stay for readers that
still use them; storage rules may expire them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_SCHEMA = "part string, folder string"


class VersionedTable:
    """A table of rows with the columns ``schema`` in named parts, for one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def _versions(self) -> dict[int, bool]:
        """Number of every version, and whether it is complete."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/versions")
        fs = path.getFileSystem(conf)
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return {int(n): fs.exists(jvm.org.apache.hadoop.fs.Path(path, f"{n}/_SUCCESS")) for n in names}

    def version(self) -> int | None:
        """The newest complete version."""
        return max((n for n, complete in self._versions().items() if complete), default=None)

    def folders(self) -> dict[str, str]:
        """The folder in use for each part; as many as the table has parts."""
        newest = self.version()
        if newest is None:
            return {}
        return dict(map(tuple, self.spark.read.schema(VERSION_SCHEMA).parquet(f"{self.root}/versions/{newest}").collect()))

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """The rows of the newest version, or of some of its parts."""
        paths = [folder for part, folder in self.folders().items() if parts is None or part in parts]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, parts: Sequence[str]) -> None:
        """Let ``rows`` (with a column ``part``) take the place of all rows of ``parts``."""
        data = f"{self.root}/data/{uuid.uuid4().hex}"
        # Adaptive execution splits large parts over several tasks and joins small ones.
        rows.hint("rebalance", "part").write.partitionBy("part").parquet(data)
        written = self.spark.read.schema(f"{self.schema}, part string").parquet(data).select("part").distinct().collect()
        folders = {part: folder for part, folder in self.folders().items() if part not in parts}
        folders |= {row.part: f"{data}/part={row.part}" for row in written}
        commit = self.spark.createDataFrame(list(folders.items()), VERSION_SCHEMA).coalesce(1)
        commit.write.parquet(f"{self.root}/versions/{max(self._versions(), default=0) + 1}")
