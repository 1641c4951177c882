"""Warehouse storage: four layers of Parquet tables under one root.

* ``landing``: accepted passages as they arrive; snapshot lines with run ids;
* ``staging``: one run of a dimension, hashed;
* ``target``: the versioned dimensions, the passage fact and its errors;
* ``marts``: gate throughput and gate analysis.

Parquet has no MERGE and a folder cannot be overwritten while it is read, so
a dimension is stored as numbered versions (``v=000001``, ...); a load writes
the next number and the newest one with Spark's ``_SUCCESS`` marker is
current.  A failed write leaves no marker and is ignored.  Facts, errors and
marts are partitioned by ``dm_date_id`` so reloads rewrite whole days only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from turnstile.sources import files

LAYERS = ("landing", "staging", "target", "marts")


def table_path(root: str, layer: str, name: str) -> str:
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}")
    return f"{root.rstrip('/')}/{layer}/{name}"


def table_exists(spark: SparkSession, root: str, layer: str, name: str) -> bool:
    path = table_path(root, layer, name)
    return files.has_success_marker(spark, path) or bool(current_version(spark, path))


def read(spark: SparkSession, root: str, layer: str, name: str, schema: str | None = None) -> DataFrame:
    """A table; pass its ``schema`` when it may still be empty (an empty
    partitioned table has no data files to take a schema from)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, layer, name))


def writer(df: DataFrame) -> DataFrameWriter:
    """Writes Parquet that Zstandard packs: passage ids and surrogates are hex text,
    which it halves and Spark's default leaves as it is."""
    return df.write.option("compression", "zstd")


def overwrite(df: DataFrame, root: str, layer: str, name: str) -> None:
    """Truncate and load (scratch and staging tables)."""
    writer(df).mode("overwrite").parquet(table_path(root, layer, name))


def append(df: DataFrame, root: str, layer: str, name: str, partition_by: str | None = None) -> None:
    w = writer(df).mode("append")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(table_path(root, layer, name))


def replace_run(df: DataFrame, root: str, layer: str, name: str, run_id: str) -> None:
    """Store ``df`` as the rows of one run, in place of any that a stopped attempt
    of this run left."""
    rows = df.withColumn("run_id", F.lit(run_id))
    writer(rows).mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(table_path(root, layer, name))


def overwrite_days(df: DataFrame, root: str, layer: str, name: str, days: list[int | None],
                   partition_by: str = "dm_date_id") -> None:
    """Replace exactly the partitions of ``days`` (None: rows without a day).  A
    dynamic overwrite replaces those that have rows in ``df``; the others are
    overwritten with no rows."""
    path = table_path(root, layer, name)
    writer(df).mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path)
    filled = {r[0] for r in df.select(partition_by).distinct().collect()}
    nothing = df.drop(partition_by).limit(0)
    for day in days:
        folder = f"{path}/{partition_by}={'__HIVE_DEFAULT_PARTITION__' if day is None else day}"
        if day not in filled and files.exists(df.sparkSession, folder):
            nothing.write.mode("overwrite").parquet(folder)


def create_empty(spark: SparkSession, root: str, layer: str, name: str, schema: str,
                 partition_by: str | None = None) -> None:
    w = spark.createDataFrame([], schema).write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(table_path(root, layer, name))


# ------------------------------------------------------------ versioned tables


def finished_versions(spark: SparkSession, path: str) -> list[str]:
    """The folders of a versioned table that were written to the end, oldest first."""
    return [f"{path}/{d}" for d in files.list_dirs(spark, path)
            if d.startswith("v=") and files.has_success_marker(spark, f"{path}/{d}")]


def current_version(spark: SparkSession, path: str) -> str | None:
    done = finished_versions(spark, path)
    return done[-1] if done else None


def read_versioned(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame | None:
    v = current_version(spark, table_path(root, layer, name))
    return spark.read.parquet(v) if v else None


def write_versioned(df: DataFrame, root: str, layer: str, name: str) -> str:
    """Write ``df`` as the next version of a table and return its folder."""
    spark = df.sparkSession
    path = table_path(root, layer, name)
    numbers = [int(d[2:]) for d in files.list_dirs(spark, path) if d.startswith("v=") and d[2:].isdigit()]
    target = f"{path}/v={max(numbers, default=0) + 1:06d}"
    writer(df).mode("errorifexists").parquet(target)
    return target
