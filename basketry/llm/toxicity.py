"""Toxic passages as maximum-scoring segments of word log-odds.

Every word scores its log-odds between toxic and clean documents, under a Dirichlet prior from the whole corpus. One
linear scan per text finds all maximal segments of such scores. How high a segment scores by chance alone depends on the
text's length by the extreme-value law for random walks, which turns the best segment into a comparable figure; a logistic
curve over labelled documents, kept apart from those that gave the log-odds, makes it a probability.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.blocks import row_blocks
from basketry.llm.shingles import lower_bytes, word_hashes

log = logging.getLogger("basketry.toxicity")

THRESHOLD = 0.3

#: Most labelled documents used to fit the model, chosen by a hash of their id.
LABELLED = 40_000

#: Words share 2**18 counters by hash, which bounds the model whatever the vocabulary.
BUCKET_BITS = 18

#: Weight of the corpus-wide prior, as a share of the toxic words seen.
PRIOR_SHARE = 0.5

#: A word counts as toxic when its log-odds reach LEAST_ODDS and exceed 0 by this many standard errors; others pull a
#: segment down a little.
LEAST_ODDS = 1.0
STANDARD_ERRORS = 3.0
DRIFT = 0.2

#: A passage is significant if chance gives one as strong in fewer than one of twenty texts of the length.
SIGNIFICANT = 0.05

#: Surprise counts up to here; without a bound, a few very long texts would decide the curve for all others.
MOST_SURPRISE = 20.0

_FIT, _CALIBRATE = 0, 1
_PASSAGES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
_SCORED = "doc_id long, known int, n_words int, best double, score double, passages array<struct<start:int,end:int,score:double>>"


@dataclass
class ToxicWords:
    """Scores by word bucket, the law of chance scores, and the curve from surprise to probability."""

    scores: np.ndarray
    rate: float = 1.0
    chance: float = 1.0
    slope: float = 1.0
    middle: float = 0.0
    #: False where no labels of both kinds were there to learn from; nothing then counts as toxic.
    learned: bool = True

    def surprise(self, best: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Minus the log of how many segments this strong a clean text of the length has by chance."""
        return np.clip(self.rate * best - np.log(self.chance * np.maximum(n_words, 1)), -MOST_SURPRISE, MOST_SURPRISE)

    def probability(self, best: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        if not self.learned:
            return np.zeros(len(best))
        return 1 / (1 + np.exp(-np.clip(self.slope * (self.surprise(best, n_words) - self.middle), -30, 30)))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score) of a sequence, in linear time."""
    total = np.append(0.0, np.cumsum(scores))
    hits = np.flatnonzero(scores > 0)
    # start, end, sum before it, sum through it, and the nearest segment to the left with a smaller sum before it
    found: list[tuple[int, int, float, float, int]] = []
    for start, before, through in zip(hits.tolist(), total[hits].tolist(), total[hits + 1].tolist(), strict=True):
        end, j = start + 1, len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= through:
                found.append((start, end, before, through, j))
                break
            start, _, before, _, link = found[j]
            del found[j:]
            j = link
    return [(a, b, through - before) for a, b, before, through, _ in found]


def _words(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = lower_bytes(batch.column(column))
    for a, b in row_blocks(offsets):
        found, cuts = word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        yield a, b, (found >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), cuts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and bucket: words in all texts, in toxic ones and in clean ones."""
    counts = np.zeros((3, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        known = batch.column(0).to_numpy(zero_copy_only=False)
        for a, b, words, cuts in _words(batch, 1):
            counts[0] += np.bincount(words, minlength=counts.shape[1])
            for row in np.flatnonzero(known[a:b] >= 0).tolist():
                np.add.at(counts[2 - int(known[a + row])], words[cuts[row] : cuts[row + 1]], 1)
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, *counts[:, used])], names=["bucket", "every", "toxic", "clean"])


def word_scores(every: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Log-odds of each bucket with an informative Dirichlet prior; what is not clearly toxic scores slightly below 0."""
    prior = max(PRIOR_SHARE * toxic.sum(), 1.0) * (every + 1e-3) / (every + 1e-3).sum()
    in_toxic, in_clean = toxic + prior, clean + prior
    odds = np.log(in_toxic / (in_toxic.sum() - in_toxic)) - np.log(in_clean / (in_clean.sum() - in_clean))
    sure = odds - STANDARD_ERRORS * np.sqrt(1 / in_toxic + 1 / in_clean)
    return np.where((sure > 0) & (odds >= LEAST_ODDS), odds, -DRIFT)


def chance_rate(scores: np.ndarray, every: np.ndarray) -> float:
    """The rate at which chance scores thin out: the positive root of E[exp(rate * score)] = 1 over the corpus."""
    share = every / max(every.sum(), 1)
    low, high = 0.0, 1.0
    if not (scores > 0).any() or (scores * share).sum() >= 0:
        return 1.0
    while (share * np.exp(high * scores)).sum() < 1 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (share * np.exp(middle * scores)).sum() < 1 else (low, middle)
    return high


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = model.value
        for batch in batches:
            counts, best, passages = np.zeros(len(batch), np.int64), np.zeros(len(batch)), []
            for a, b, words, cuts in _words(batch, 2):
                scores = words_of.scores[words]
                counts[a:b] = np.diff(cuts)
                for row in range(b - a):
                    found = maximal_segments(scores[cuts[row] : cuts[row + 1]])
                    best[a + row] = max((x[2] for x in found), default=0.0)
                    least = (np.log(words_of.chance * max(counts[a + row], 1)) - np.log(SIGNIFICANT)) / words_of.rate
                    passages.append([{"start": x, "end": y, "score": s} for x, y, s in found if s >= least])
            arrays = [batch.column(0), batch.column(1), pa.array(counts.astype(np.int32)), pa.array(best), pa.array(words_of.probability(best, counts)), pa.array(passages, _PASSAGES)]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "known", "n_words", "best", "score", "passages"])

    return run


def _scored(texts: DataFrame, model: ToxicWords) -> DataFrame:
    return texts.mapInArrow(_score(texts.sparkSession.sparkContext.broadcast(model)), _SCORED)


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a logistic curve, by Newton's method with a weak pull towards flat."""
    design = np.stack([x, np.ones(len(x))], axis=1)
    weights = np.array([0.0, np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - 1e-3 * weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weights = weights + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    slope = max(weights[0], 1e-6)
    return slope, -weights[1] / slope


def fit_toxic_words(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> ToxicWords:
    """Learn from `labels` (doc_id, toxic 0 or 1), as far as `usable` holds for a row, and from all texts of `docs`.

    At most LABELLED labelled documents take part, a fixed choice by a hash of their id; three quarters give the log-odds
    and the rest the curve, or all of them where the rest has labels of one kind only. The corpus-wide prior counts every
    document. Without labels of both kinds nothing can be learned: a warning is logged, and every text scores 0.
    """
    spark = docs.sparkSession
    rows = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    rows = rows.where(usable) if usable is not None else rows
    rows = rows.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("known"))
    order = F.xxhash64(F.lit("labelled"), "doc_id")
    chosen = rows.orderBy(order, "doc_id").limit(LABELLED).withColumn("part", F.when(F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4)) == 0, _CALIBRATE).otherwise(_FIT).cast("long"))
    chosen = spark.createDataFrame(chosen.toPandas(), "doc_id long, known int, part long")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    known = F.when(F.col("part") == _FIT, F.col("known")).otherwise(-1)
    counted = texts.join(F.broadcast(chosen), "doc_id", "left").select(known.alias("known"), "text")
    sums = counted.mapInArrow(_count, "bucket long, every long, toxic long, clean long").groupBy("bucket").agg(*(F.sum(x).alias(x) for x in ("every", "toxic", "clean"))).toPandas()
    every, toxic, clean = (np.zeros(1 << BUCKET_BITS) for _ in range(3))
    for out, name in ((every, "every"), (toxic, "toxic"), (clean, "clean")):
        out[sums["bucket"]] = sums[name]
    scores = word_scores(every, toxic, clean)
    model = ToxicWords(scores, chance_rate(scores, every))
    labelled = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "known", "text", "part")
    for part in (labelled.where(F.col("part") == _CALIBRATE), labelled):
        seen = _scored(part.drop("part"), model).select("known", "n_words", "best").toPandas()
        y = seen["known"].to_numpy(float)
        if 0 < y.sum() < len(y):
            break
    else:
        log.warning("no labels of both toxic and clean documents; no text will count as toxic")
        model.learned = False
        return model
    best, n_words = seen["best"].to_numpy(float), seen["n_words"].to_numpy(float)
    clean_rows = (y == 0) & (n_words > 0)
    if clean_rows.any():
        model.chance = float(np.log(2) * np.median(np.exp(np.minimum(model.rate * best[clean_rows], 50)) / n_words[clean_rows]))
    model.slope, model.middle = _fit_curve(model.surprise(best, n_words), y)
    return model


def score_toxicity(docs: DataFrame, model: ToxicWords) -> DataFrame:
    """Per document (doc_id, n_words, best, score, passages): how likely it is toxic, and where.

    `score` runs from 0 to 1. `passages` lists every significant segment by its word numbers (end exclusive); words are
    runs of letters and digits in lower case. NULL and empty texts have no passage and the score that their length gives.
    Every row is scored on its text alone, so repeated rows score alike.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(-1).alias("known"), F.coalesce("text", F.lit("")).alias("text"))
    return _scored(texts, model).drop("known")
