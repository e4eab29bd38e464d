"""Writers: table snapshots, the published master, key lists and reports.

Every writer puts a complete copy in a new folder and only then points
readers at it, so a reader never sees a half-written table:

* snapshots live in ``<root>/snapshot=<n>``; Spark's ``_SUCCESS`` marker
  tells complete snapshots apart, and readers take the highest complete
  one;
* published copies live in ``<root>/v=<id>`` and a small ``CURRENT`` file
  names the live version; it is rewritten after the copy is complete.

File-system access goes through Hadoop's ``FileSystem`` so the same code
works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide.functions.times import day_of, parse_iso_utc

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": None,
}


EMPTY_MARK = "\u0000"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


# -- snapshots ---------------------------------------------------------------

def complete_snapshots(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_dirs(spark, root):
        if name.startswith("snapshot=") and exists(spark, f"{root}/{name}/_SUCCESS"):
            try:
                out.append(int(name.split("=", 1)[1]))
            except ValueError:
                continue
    return sorted(out)


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    snaps = complete_snapshots(spark, root)
    return f"{root}/snapshot={snaps[-1]}" if snaps else None


def write_snapshot(df: DataFrame, root: str, snapshot_id: int) -> str:
    """Write ``df`` as snapshot ``snapshot_id`` of the table at ``root``."""
    path = f"{root}/snapshot={snapshot_id}"
    df.write.mode("overwrite").parquet(path)
    return path


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as the whole table at a path of this job, also when a step is repeated."""
    df.write.mode("overwrite").parquet(path)


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next snapshot at ``root``, one folder per portal, and read it back."""
    spark = df.sparkSession
    path = f"{root}/snapshot={next_snapshot_id(spark, root)}"
    df.write.mode("overwrite").partitionBy("source").parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


def next_snapshot_id(spark: SparkSession, root: str) -> int:
    snaps = complete_snapshots(spark, root)
    return snaps[-1] + 1 if snaps else 0


# -- published copies ---------------------------------------------------------

def publish(spark: SparkSession, root: str, write) -> str:
    """Write a new version with ``write(version_path)``, then make it current."""
    version = f"v={int(time.time() * 1000)}-{uuid.uuid4().hex[:6]}"
    path = f"{root}/{version}"
    write(path)
    write_text_file(spark, f"{root}/CURRENT", version)
    return path


def current_version(spark: SparkSession, root: str) -> str | None:
    v = read_text_file(spark, f"{root}/CURRENT")
    return f"{root}/{v.strip()}" if v else None


def write_master_copies(df: DataFrame, path: str, ts_col: str = "scraped_at") -> None:
    """Day-partitioned Parquet under ``path/parquet``; headed CSV, taken from it, under ``path/csv``."""
    (df.withColumn("day", day_of(parse_iso_utc(ts_col)))
       .write.mode("overwrite").partitionBy("day").parquet(f"{path}/parquet"))
    df = read_master_parquet(df, path)
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    writer = text.write.mode("overwrite")
    for k, v in CSV_OPTIONS.items():
        if v is not None:
            writer = writer.option(k, v)
    writer.csv(f"{path}/csv")


def read_master_parquet(df: DataFrame, path: str) -> DataFrame:
    """The rows of ``df`` as the Parquet copy under ``path`` holds them."""
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/parquet").select(df.columns)


def read_master_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a headed master CSV back with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    reader = spark.read.schema(schema)
    for k, v in CSV_OPTIONS.items():
        if v is not None:
            reader = reader.option(k, v)
    # an unquoted empty field is NULL; a quoted one ("") is the empty string
    df = reader.option("emptyValue", EMPTY_MARK).csv(path)
    return df.select(*[F.when(F.col(c) == EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
                       for c in columns])


def publish_master(spark: SparkSession, df: DataFrame, root: str) -> str:
    return publish(spark, root, lambda p: write_master_copies(df, p))


# -- key lists and reports -------------------------------------------------------

def write_key_lists(df: DataFrame, root: str) -> None:
    """One folder of text files per portal, one key per line, replacing the previous lists."""
    (df.select("source", "key")
       .write.mode("overwrite").partitionBy("source").text(root))


def write_report_tables(summary: DataFrame, missing: DataFrame, metadata: DataFrame,
                        root: str) -> None:
    summary.write.mode("overwrite").parquet(f"{root}/summary")
    missing.write.mode("overwrite").partitionBy("dataset").parquet(f"{root}/missing_by_column")
    metadata.write.mode("overwrite").parquet(f"{root}/metadata")
