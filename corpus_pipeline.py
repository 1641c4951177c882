"""From raw documents to a training mix.

``STAGES`` lists the stages in order.  Each takes the session, the documents
that the stage before kept, and the folder with the other tables, and returns
the documents it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import benchmark_leaks, language, mixing, personal_data, simhash
from turnstile.llm.frames import stored
from turnstile.llm.queries import benchmark_items
from turnstile.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts without a recognisable language and fills in missing labels."""
    return language.keep_identified(docs, language.samples(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that repeat a benchmark item."""
    return benchmark_leaks.remove_leaks(docs, benchmark_items(spark, tables_dir))


def remove_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data, and terms that give it away, in every text."""
    return personal_data.remove(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes documents from all sources by weight, with the words of each that
    the mix takes and the slot where it first appears."""
    return mixing.mixed(docs, weights=(3, 1, 2), share=1.5, most=2.0)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data removal", remove_personal_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
