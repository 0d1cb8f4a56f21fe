"""Intermediate tables of one run, kept in the shared checkpoint folder.

Multi-step operators cut lineage by writing a step's rows as Parquet and
reading them back: a lost executor then costs only the running step. The
tables lie below ``spark.checkpoint.dir``, which every executor can reach.
Once a step is written, nothing reads its shuffle files again, so Spark is told
to free them at once instead of when the driver next collects garbage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.session import scratch_path

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Tables written by one run; ``drop`` removes those the result no longer needs."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_path(spark, name)
        self._written: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and return it as read back."""
        path = f"{self.root}/{name}"
        before = self.spark.conf.get(_FREE_SHUFFLES, "false")
        self.spark.conf.set(_FREE_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(_FREE_SHUFFLES, before)
        self._written.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this run wrote itself."""
        for name in names:
            path = f"{self.root}/{name}"
            if path in self._written:
                target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
                self._written.discard(path)
