"""Reading the input tables.

Inputs are Parquet tables in one folder, one file or folder per table:
``passage_messages`` (broker messages) and the five snapshot tables whose
cells are CSV text exactly as exported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGES = "passage_messages"
PERSONS = "person_snapshots"
DEPARTMENTS = "department_snapshots"
GATES = "gate_snapshots"
LOCATIONS = "location_snapshots"
PASSCARDS = "passcard_batches"

SNAPSHOT_TABLES = (PERSONS, DEPARTMENTS, GATES, LOCATIONS, PASSCARDS)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table by name; Parquet keeps pruning and pushdown."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has
    cores (a large file written as one row group is read by one task).
    Parsing JSON bodies is CPU-bound, so spreading first pays for the
    shuffle; a scan that is already wide is left alone and adds no shuffle."""
    spark = df.sparkSession
    try:
        cores = spark.sparkContext.defaultParallelism
    except Exception:
        return df
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The broker message table, spread over the cluster's cores."""
    return spread(read_table(spark, tables_dir, MESSAGES))


def snapshots(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)
