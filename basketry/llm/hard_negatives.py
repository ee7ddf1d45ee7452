"""Mining hard negatives: rows of another label that score nearly as high for an anchor as its positives do.

All rows are coded once (see `bit_codes`). An anchor then meets every row, block by block, but only as a code: intervals say
which rows may still belong to the answer, and those alone are scored with whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.bit_codes import CodedQuery, encode
from basketry.sources.intermediate import kept

ROW_BLOCK = 16384
ANCHOR_BLOCK = 4096

#: Shares of the positive's score between which a negative counts as hard, in hundredths.
LEAST, MOST = 80, 100

_CODED = "vec_id long, label int, vector array<long>, codes array<long>, alignments array<double>, rests array<double>"


def _rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def coded_vectors(vectors: DataFrame) -> DataFrame:
    """The rows with their codes. Of rows that repeat an id, the one with the smallest label and vector is taken."""
    given = vectors.where("vec_id is not null and label is not null and size(vector) > 0")
    single = given.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")

    def run(batches):
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                coded = encode(_rows(part["vector"]).astype(float))
                lists = [pa.array(list(x.reshape(len(part), -1))) for x in (coded[0].view(np.int64), *coded[1:])]
                yield pa.RecordBatch.from_arrays([part["vec_id"], part["label"], part["vector"], *lists], names=["vec_id", "label", "vector", "codes", "alignments", "rests"])

    return single.select("vec_id", F.col("label").cast("int").alias("label"), "vector").mapInArrow(run, _CODED)


class _Block:
    """Coded rows of one block, which anchors ask one after another."""

    def __init__(self, rows: pa.Table):
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors, self.alignments, self.rests = (_rows(rows[x]) for x in ("vector", "alignments", "rests"))
        self.codes = _rows(rows["codes"]).view(np.uint64).reshape(len(rows), self.alignments.shape[1], -1)

    def scored(self, vector: np.ndarray, among: np.ndarray, may_count) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores), best first and ties by id, of the rows `among` whose interval always passed `may_count`."""
        levels = CodedQuery(vector.astype(float)).intervals(self.codes[among], self.alignments[among], self.rests[among])
        answer = None
        while True:
            try:
                low, high = levels.send(answer)
            except StopIteration:
                break
            answer = np.flatnonzero(may_count(low, high))
            among = among[answer]
        scores = self.vectors[among] @ vector
        order = np.lexsort((self.ids[among], -scores))
        return self.ids[among][order], scores[order]


def _meet(rows: DataFrame, anchors: DataFrame, search, found: str) -> DataFrame:
    """Bring every block of anchors together with every block of rows whose vectors have the same length."""
    row_blocks, anchor_blocks = (max(1, -(-x.count() // size)) for x, size in ((rows, ROW_BLOCK), (anchors, ANCHOR_BLOCK)))
    part = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    keys = ("length", "row_block", "anchor_block")
    dealt = rows.withColumns({"length": F.size("vector"), "row_block": part(row_blocks), "anchor_block": every(anchor_blocks)})
    asked = anchors.withColumns({"length": F.size("vector"), "anchor_block": part(anchor_blocks), "row_block": every(row_blocks)})
    return dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, found)


def _table(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = [np.concatenate(x) for x in zip(*rows, strict=True)] if rows else [np.zeros(0, np.int64)] * len(names)
    return pa.table([pa.array(x, pa.int64()) for x in columns], names=names)


def _best(found: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5) -> DataFrame:
    """For each anchor and each of its positives, the highest rows of other labels that score nearly as high.

    `vectors` holds vec_id, label and a whole-number `vector`; `anchors` holds the vec_id of those to mine for. A row's score
    is its inner product with the anchor; higher scores come first, ties by smaller id. An anchor's positives are its first
    other rows of the same label. A negative scores at least 80% of the positive and no more than it; so a positive below zero
    has none.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score. Rows with a NULL id, label or
    vector, or an empty one, take no part; an id that repeats counts once. Only vectors of one length are compared. Products
    must fit in 57 bits.
    """
    coded = kept(coded_vectors(vectors))
    asked = kept(coded.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi").select("vec_id", "label", "vector"))

    def find_positives(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        if not len(rows) or not len(wanted):
            return _table([], ("anchor_id", "vec_id", "score"))
        found, block = [], _Block(rows)
        kth = lambda low: np.partition(low, -positives)[-positives] if len(low) > positives else -np.inf
        for anchor in wanted.to_pylist():
            same = np.flatnonzero((block.labels == anchor["label"]) & (block.ids != anchor["vec_id"]))
            ids, scores = block.scored(np.array(anchor["vector"]), same, lambda low, high: high >= kth(low))
            found.append((np.full(len(ids[:positives]), anchor["vec_id"]), ids[:positives], scores[:positives]))
        return _table(found, ("anchor_id", "vec_id", "score"))

    near = _best(_meet(coded, asked, find_positives, "anchor_id long, vec_id long, score long"), positives, "anchor_id")
    pairs = near.groupBy("anchor_id").agg(F.collect_list("vec_id").alias("positive_ids"), F.collect_list("score").alias("scores"))
    paired = kept(asked.join(pairs.withColumnRenamed("anchor_id", "vec_id"), "vec_id"))

    def find_negatives(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        if not len(rows) or not len(wanted):
            return _table([], ("anchor_id", "positive_id", "positive_score", "vec_id", "score"))
        found, block = [], _Block(rows)
        for anchor in wanted.to_pylist():
            other = np.flatnonzero(block.labels != anchor["label"])
            least, most = LEAST * min(anchor["scores"]) // 100, max(anchor["scores"])
            ids, scores = block.scored(np.array(anchor["vector"]), other, lambda low, high: (high >= least) & (low <= most))
            for positive, score in zip(anchor["positive_ids"], anchor["scores"], strict=True):
                fitting = np.flatnonzero((LEAST * score <= 100 * scores) & (100 * scores <= MOST * score))[:negatives]
                same = lambda value: np.full(len(fitting), value)
                found.append((same(anchor["vec_id"]), same(positive), same(score), ids[fitting], scores[fitting]))
        return _table(found, ("anchor_id", "positive_id", "positive_score", "vec_id", "score"))

    hard = _meet(coded, paired, find_negatives, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    return _best(hard, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
