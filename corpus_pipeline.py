"""From raw documents to a training mixture, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with the columns it got. `run` writes what a
stage returns before the next one reads it, so a stage never depends on work of an earlier one being repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import contamination, line_runs, mixing, simhash, toxicity
from basketry.llm.blocks import NO_ID, known_id
from basketry.sources.intermediate import kept


def _matched(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Rows of `docs` by whether their id is in `found`; the columns stay as they are, whatever their names."""
    rows = docs.select(known_id("doc_id").alias("id"), F.struct(*(F.col(f"`{x}`") for x in docs.columns)).alias("row"))
    return rows.join(found.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id")).distinct(), "id", how).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that read as toxic. NULL ids share one verdict: one toxic text among them drops all."""
    model = toxicity.fit_toxic_words(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = toxicity.score_toxicity(docs, model)
    return _matched(docs, scored.where(F.col("score") >= toxicity.THRESHOLD), "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut line runs that stood in an earlier document; a document of which nothing is left goes, empty ones stay."""
    cut = line_runs.remove_repeated_lines(docs)
    anything = (F.size("removed") == 0) | (F.length(F.trim("text")) > 0)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.where(anything).select(*(changed.get(x, F.col(f"row.`{x}`")).alias(x) for x in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest id in each group of near-duplicates."""
    groups = simhash.near_duplicate_groups(docs)
    return _matched(docs, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))), "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    found = contamination.contained_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _matched(docs, found, "left_anti")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents at the target shares of sources, languages and topics."""
    return mixing.mix_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, over the documents in `data_dir`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = kept(stage(spark, docs, data_dir))
    return docs
