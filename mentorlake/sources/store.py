"""A folder of stored warehouse tables, each replaced whole on every refresh.

A table is a Parquet folder `<root>/<name>`.  Spark's file committer writes the
`_SUCCESS` marker only after every file of a write is in place, so a folder without it
was left by a stopped run.  Overwriting deletes the old folder before writing, so a table
never mixes rows of two runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableStore:
    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hconf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(hconf), p

    def state(self, name: str) -> str:
        """`complete`, `partial` (folder without a commit marker) or `missing`."""
        fs, p = self._fs(self.path(name))
        if not fs.exists(p):
            return "missing"
        marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name) + "/_SUCCESS")
        return "complete" if fs.exists(marker) else "partial"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Store `df` as table `name`, replacing any old or partial version whole."""
        writer = df.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(name))

    def read(self, name: str) -> DataFrame:
        if self.state(name) != "complete":
            raise FileNotFoundError(f"table {name} at {self.path(name)} is {self.state(name)}")
        return self.spark.read.parquet(self.path(name))
