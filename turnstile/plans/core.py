"""Shared building blocks of the jobs: parsed messages, passages,
dimensions and facts as lazy DataFrames over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators import dimensions as dims
from turnstile.operators import facts as fx
from turnstile.operators import messages as msg
from turnstile.operators import scd
from turnstile.session import use_utc
from turnstile.sources import tables


def parsed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return msg.parse_messages(tables.messages(spark, tables_dir))


def classified_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.classify(parsed_messages(spark, tables_dir))


def accepted_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classified_messages(spark, tables_dir).filter(F.col("accepted"))


def passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages, one row per passage id (earliest publish wins)."""
    return msg.distinct_passages(accepted_messages(spark, tables_dir))


def snapshot_lines(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    use_utc(spark)
    name = {"gate": tables.GATES, "person": tables.PERSONS, "department": tables.DEPARTMENTS,
            "location": tables.LOCATIONS, "passcard": tables.PASSCARDS}[entity]
    return tables.snapshots(spark, tables_dir, name)


def known_person_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_lines(spark, tables_dir, "person").select(F.col("id").alias("person_id")).filter(
        F.col("person_id").isNotNull()).distinct()


def passcard_lines_with_known_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passcard lines whose owner is a known person (any person file)."""
    lines = snapshot_lines(spark, tables_dir, "passcard")
    return lines.join(known_person_ids(spark, tables_dir), "person_id", "left_semi")


def dimension(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """All snapshot files of ``entity`` loaded into its versioned dimension."""
    if entity == "passcard":
        lines = passcard_lines_with_known_owner(spark, tables_dir)
    else:
        lines = snapshot_lines(spark, tables_dir, entity)
    return scd.load_dimension(lines, dims.SPECS[entity]).select(*dims.table_columns(entity))


def staged_facts(spark: SparkSession, tables_dir: str, mode: str = "as_of",
                 card_columns: dict[str, str] | None = None) -> DataFrame:
    return fx.enrich(passages(spark, tables_dir), dimension(spark, tables_dir, "gate"),
                     dimension(spark, tables_dir, "passcard"), mode, card_columns)


def facts_with_card(spark: SparkSession, tables_dir: str, **columns: str) -> DataFrame:
    """Facts with columns of their card version (``new_name="column"``), taken
    in the lookup that resolves the card."""
    staged = staged_facts(spark, tables_dir, card_columns=columns)
    return staged.filter(fx.is_complete()).select(*fx.FACT_COLUMNS, *columns)


def facts_and_errors(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return fx.split_unresolved(staged_facts(spark, tables_dir))


def facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts_and_errors(spark, tables_dir)[0]


def granted_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts(spark, tables_dir).filter(F.col("dm_status_id").isin(*fx.GRANTED))


def current(dim: DataFrame, flag: str = "current_flag") -> DataFrame:
    return dim.filter(F.col(flag) == "Y")
