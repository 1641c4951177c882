"""The corpus operators applied to the corpus tables.

Each function takes the session and the folder that holds the tables and
returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import (
    benchmark_leaks,
    collocations,
    language,
    manifest,
    mixing,
    page_text,
    personal_data,
    secrets,
    simhash,
    tokens,
    url_rules,
    vector_search,
    web_archives,
)
from turnstile.sources.tables import read_table


def _held_out(doc_id: str = "doc_id"):
    """A third of the documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from the labels of two thirds of
    them; ``held_out`` marks the rest, for an honest accuracy."""
    docs = read_table(spark, tables_dir, "documents")
    texts = language.samples(docs.where(~_held_out()))
    found = language.identify(docs, texts).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of each document, by fingerprint."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                          max_tokens: int = 2048) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context
    length.  ``tokenizer_dir`` defaults to the setting TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = tokens.token_counts(read_table(spark, tables_dir, "documents"), path)
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens",
                        (F.col("n_tokens") > max_tokens).alias("over_limit"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes: sources weigh
    3, 1, 2 in turn and give one and a half times all words, none over twice."""
    found = mixing.mix(read_table(spark, tables_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return found.withColumnRenamed("id", "doc_id").select("doc_id", "size", "source_size", "target", "taken", "source",
                                                          "first_slot")


def benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items as question and answer: the last sentence of an item is
    its answer, unless it is the only one."""
    items = read_table(spark, tables_dir, "benchmark")
    items = items.withColumn("answer", F.regexp_extract("text", r"(?s)^.*[.?!]\s+(\S.*)$", 1))
    return items.select("item_id", F.expr("left(text, length(text) - length(answer))").alias("question"), "answer")


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item and the overlaps."""
    found = benchmark_leaks.find_leaks(read_table(spark, tables_dir, "documents"), benchmark_items(spark, tables_dir))
    return found.withColumnRenamed("id", "doc_id")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest integer inner products of every hundredth embedding with
    all others; components are scaled by 1024 and rounded down."""
    table = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double")).alias("vector"),
        F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))").alias("whole"))
    table = table.where("whole").drop("whole")
    found = vector_search.top_k(table, table.where("id % 100 = 0"), k=10)
    return found.select(F.col("query").alias("query_id"), F.col("rank").cast("int").alias("rank"),
                        F.col("id").alias("vec_id"), "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    pages = read_table(spark, tables_dir, "pages").select(F.struct("page_id", "url").alias("id"), "html")
    return page_text.extract(pages, id_col="id").select("id.page_id", "id.url", "text",
                                                        F.length("text").cast("long").alias("n_chars"))


#: Hosts and paths with a known verdict; the longest that fits a URL decides.
URL_RULES = [
    url_rules.Rule("allow", "com", "/"),
    url_rules.Rule("block", "example.com", "/en/"),
    url_rules.Rule("allow", "www.example.com", "/en/"),
    url_rules.Rule("block", "net", "/es/"),
    url_rules.Rule("block", "net", "/fr/"),
]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed: by a known rule, or by token
    combinations mined from the URLs that rules judge."""
    found = url_rules.judge(read_table(spark, tables_dir, "pages"), URL_RULES)
    return found.withColumnRenamed("id", "page_id")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every secret in every document, with its place and score."""
    return secrets.find_secrets(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the pattern
    spans, and all spans with the revealing terms."""
    found = personal_data.annotate(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select(F.col("row.doc_id").alias("doc_id"), *map(count, personal_data.KINDS[:4]), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each page stands in web archives that were written and read back."""
    found = web_archives.round_trip(read_table(spark, tables_dir, "pages"), "page_id", "url", "html")
    return found.select(F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                        F.col("type").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to"))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in a Merkle tree by source, and what its proof says
    after every fifth text, by id, was changed to lower case."""
    def leaf(text):
        return manifest.row_hash(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    upper = "".join(map(chr, range(65, 91)))
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", leaf(F.col("text")).alias("leaf"), F.when(
        changed, leaf(F.translate("text", upper, upper.lower()))).alias("changed"))
    found = manifest.manifest(docs, "doc_id", "source", "leaf")
    folded = manifest.fold(F.coalesce("row.changed", "row.leaf"), F.col("path"))
    return found.select("row.doc_id", "row.leaf", F.col("group_root").alias("subroot"), "root",
                        F.sha2(manifest.path_text(F.col("path")), 256).alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
