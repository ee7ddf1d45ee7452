"""Exact search for the highest inner products, by the threshold algorithm over sorted per-dimension lists.

Vectors are dealt into blocks. In each block, every dimension has its rows sorted by value. A query reads all its lists
in step, from the end that adds most, and scores each row it meets. What a row not met yet can reach is bounded by the
values just read; once that bound is below the kth best score, the rest of the block cannot matter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
QUERY_ROWS = 4096

_FOUND = "query_id long, vec_id long, score long"


def block_top_k(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query, id, score) of the k best rows for each query, ties to the smaller id; a row never meets its own id."""
    exact = np.abs(rows).max(initial=0).astype(float) * np.abs(queries).max(initial=0) * max(rows.shape[1], 1) < 2**53
    kind = np.float64 if exact else np.int64
    rows, queries = rows.astype(kind), queries.astype(kind)
    order = np.argsort(-rows, axis=0, kind="stable")
    values = np.take_along_axis(rows, order, axis=0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    found = []
    for at, (name, query) in enumerate(zip(query_ids.tolist(), queries, strict=True)):
        high, low = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        met = ids == name
        best, best_ids = np.zeros(0, kind), np.zeros(0, np.int64)
        depth, read = 16, 0
        while read < len(ids):
            depth = min(depth, len(ids))
            new = np.zeros(len(ids), bool)
            new[order[read:depth][:, high]] = True
            new[order[len(ids) - depth : len(ids) - read][:, low]] = True
            if depth == len(ids):
                new[:] = True  # rows that add nothing in any list
            new &= ~met
            met |= new
            best, best_ids = np.append(best, rows[new] @ query), np.append(best_ids, ids[new])
            if len(best) > k:
                least = np.partition(best, len(best) - k)[len(best) - k]
                best_ids, best = best_ids[best >= least], best[best >= least]
                if values[depth - 1] @ up[at] + values[len(ids) - depth] @ down[at] < least:
                    break
            read, depth = depth, depth * 4
        top = np.lexsort((best_ids, -best))[:k]
        found.append((np.full(len(top), name), best_ids[top], best[top].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def highest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query, the k rows with the highest inner product.

    Both inputs hold vec_id and a whole-number `vector`; only vectors of equal length are compared. A query does not find
    its own id. Ties go to the smaller id, ranks start at 1, and a query with fewer candidates has fewer ranks. Rows with
    a NULL id or vector, or an empty one, take no part. Queries and rows meet block by block, so no task holds all of
    either.
    """
    vectors = vectors.select("vec_id", "vector", F.size("vector").alias("length")).where("vec_id is not null and length > 0")
    queries = queries.select("vec_id", "vector", F.size("vector").alias("length")).where("vec_id is not null and length > 0")
    row_blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-queries.count() // QUERY_ROWS))
    part = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    keys = ("length", "row_block", "query_block")
    dealt = vectors.withColumn("row_block", part(row_blocks)).withColumn("query_block", every(query_blocks))
    asked = queries.withColumn("query_block", part(query_blocks)).withColumn("row_block", every(row_blocks))

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        if not len(rows) or not len(wanted):
            found = (np.zeros(0, np.int64),) * 3
        else:
            found = block_top_k(rows["vec_id"].to_numpy(), _matrix(rows["vector"]), wanted["vec_id"].to_numpy(), _matrix(wanted["vector"]), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    found = dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(table: DataFrame, column: str, scale: int = 256, others: tuple[str, ...] = ()) -> DataFrame:
    """(vec_id, vector): each component x as floor(scale * x); vectors with NULL or non-finite components are left out.

    Columns named in `others` come along unchanged.
    """
    given = F.col(column).cast("array<double>")
    finite = F.forall(given, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(finite).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(given, lambda x: F.floor(x * scale)).alias("vector"), *others)
