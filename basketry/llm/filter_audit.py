"""How text filters interact: what each one removes, in every order in which they could be applied.

Every document is judged once, by all filters. What an order of filters does then follows from how many documents fail which
filters together, so the 120 orders cost nothing beyond that one pass.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.blocks import known_id
from basketry.llm.term_matrix import row_totals, term_matrix
from basketry.sources.intermediate import kept

#: A: fewer words than this; B: fewer distinct words per hundred; C: more capitals A-Z per hundred characters.
LEAST_WORDS = 100
LEAST_DISTINCT = 80
MOST_CAPITALS = 10
#: D: holds any of these; E: repeats the text of a document with a smaller id.
SYMBOLS = "[#$%&*|]"

FILTERS = "ABCDE"


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed): the letters of the filters that each document fails, and its language.

    NULL texts are empty ones, and a NULL language is ''. Rows without an id stand before all others; rows that repeat both id
    and text are no copies of each other, as neither id is smaller.
    """
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(F.regexp_replace("text", "[^A-Z]++", "")).cast("long")
    given = docs.select("doc_id", known_id("doc_id").alias("id"), F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    row = F.struct(
        "doc_id",
        "id",
        "part",
        (100 * capitals > MOST_CAPITALS * F.length("text").cast("long")).alias("c"),
        F.col("text").rlike(SYMBOLS).alias("d"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    totals = kept(row_totals(term_matrix(given.select(row.alias("row"), "text"))).select("row.*", "n_words", "n_terms"))
    first = totals.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    fails = {
        "A": F.col("n_words") < LEAST_WORDS,
        "B": 100 * F.col("n_terms") < LEAST_DISTINCT * F.col("n_words"),
        "C": F.col("c"),
        "D": F.col("d"),
        "E": F.col("first").isNull(),
    }
    letters = [F.when(failing, letter).otherwise("") for letter, failing in fails.items()]
    return totals.join(first, ["digest", "id"], "left").select("doc_id", "part", F.concat(*letters).alias("failed"))


def filter_interactions(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What each step of each order of the filters does, per part of the corpus.

    Columns: part, filter_order (such as BADCE), step (from 1), and numbers of documents: kept after the step; removed by it;
    redundant (failing its filter, but removed before); unique_fails (failing its filter alone); good_lost and toxic_lost
    (removed here, though or as labelled so); shapley (what its filter removes in all 120 orders together).

    `labels` holds doc_id, quality and toxic; where it repeats an id, one label of 1 is enough. Every part has 600 rows; a
    table without rows has no parts.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    number = lambda condition, of="n": F.sum(F.when(condition, F.col(of)).otherwise(0))
    together = failed.join(marks, "doc_id", "left").groupBy("part", "failed").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    orders = F.array(*(F.lit("".join(x)) for x in permutations(FILTERS)))
    steps = together.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    steps = steps.withColumn("filter", F.expr("substring(filter_order, step, 1)"))
    fails = F.col("failed").contains(F.col("filter"))
    gone = F.expr("translate(failed, left(filter_order, step - 1), '') <> failed")
    found = steps.groupBy("part", "filter_order", "step", "filter").agg(
        number(~gone & ~fails).alias("kept"),
        number(~gone & fails).alias("removed"),
        number(gone & fails).alias("redundant"),
        number(F.col("failed") == F.col("filter")).alias("unique_fails"),
        number(~gone & fails, "good").alias("good_lost"),
        number(~gone & fails, "toxic").alias("toxic_lost"),
    )
    return found.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")
