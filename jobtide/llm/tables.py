"""Reading the corpus tables and keeping intermediate results.

Intermediate tables go to the shared folder of ``spark.checkpoint.dir`` as
Parquet, so a lost executor never loses finished work and later steps start
from a short plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtide.sources.workspace import new_run_dir


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Steps:
    """The intermediate tables of one job: saved as it goes, dropped once nothing reads them."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.paths: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        self.paths[name] = new_run_dir(self.spark, name)
        return _written(df, self.paths[name])

    def drop(self, *names: str) -> None:
        """Delete tables that this job has written."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back."""
    return _written(df, new_run_dir(df.sparkSession, name))


def _written(df: DataFrame, path: str) -> DataFrame:
    """The shuffle files behind a table go as soon as it is complete, so a job of
    many steps needs the disk of its largest step, not of all."""
    spark = df.sparkSession
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)

