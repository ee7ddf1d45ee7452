"""Runnable queries over a folder of tables; each applies one operator to whole tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import contamination, filter_audit, line_runs, mixing, packing, repeated_bytes, secrets, simhash, token_counts, top_k, toxicity, url_filter

URL_RULES = {"net/": url_filter.BLOCK, "example.net/en/": url_filter.ALLOW, "example.com/de/": url_filter.BLOCK, "org/fr/": url_filter.ALLOW}

TOKEN_MODEL = "piece_bpe_32k.model"
PACKING_MODEL = "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block or allow every page by the rules above, or else by the words of its URL."""
    return url_filter.filter_urls(_table(spark, data_dir, "pages"), URL_RULES)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, with the model in the folder that TOKENIZER_DIR names."""
    model = Path(os.environ["TOKENIZER_DIR"], TOKEN_MODEL).read_bytes()
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), model)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without line runs that stood in an earlier one."""
    found = line_runs.remove_repeated_lines(_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0), lambda n, x: n + x["end"] - x["start"])
    return found.select("row.doc_id", "n_lines", removed.alias("n_removed"), "removed", "text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return contamination.contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of documents at the target shares of sources, languages and topics."""
    return mixing.mix_documents(_table(spark, data_dir, "documents"))


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many credentials of each kind a document holds, and where."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("strong", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secrets.STRONG),
        F.sha2(_joined("strong"), 256).alias("base_sha256"),
        _joined("spans").alias("spans"),
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    found = repeated_bytes.remove_repeated_bytes(_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector, against all others."""
    vectors = top_k.whole_vectors(_table(spark, data_dir, "embeddings"), "embedding")
    return top_k.highest_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def held_out(doc_id: str) -> Column:
    """A fixed quarter of all documents, whose labels no model sees."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from labels outside the held-out quarter."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.fit_toxic_words(docs, _table(spark, data_dir, "labels"), ~held_out("doc_id"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "passages"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048, with the model in the folder that TOKENIZER_DIR names."""
    model = Path(os.environ["TOKENIZER_DIR"], PACKING_MODEL).read_bytes()
    found = packing.pack_documents(_table(spark, data_dir, "documents"), model)
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order."""
    failed = filter_audit.failed_filters(_table(spark, data_dir, "documents"))
    return filter_audit.filter_interactions(failed, _table(spark, data_dir, "labels"))
