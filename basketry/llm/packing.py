"""Packing token ids into sequences of one length, by shortest-pack-first over the histogram of lengths.

Which sequences exist depends only on how many documents have each length. The plan is made from those counts alone:
lengths are placed longest first, each into the sequences with most room, and equal sequences are handled as one range.
Its size follows the sequence length, not the corpus. Documents then find their place by their rank within their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.byte_bpe import encoder_of, id_type
from basketry.sources.intermediate import kept

SIZE = 2048

#: Id that ends each document.
END = 1

#: Documents are cut only where padding would otherwise take a larger share than this.
PADDING = 0.01

_CHUNKS = "doc_id long, start long, length int, ids binary, doc_tokens long, nth long"
_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_BATCH_BYTES = 1 << 22
_BATCH_ROWS = 512

#: Ranks are handed out to this many chunks at a time, so that a frequent length is no single join key.
_RUN = 1024


class PackingPlan:
    """Where each document of each length goes, for a histogram `counts` of lengths 1 to `size`.

    A slot (length, rank, count, start, taken, sequence, offset) says: of the `count` documents of that length from that
    rank on, the tokens from `start` on, `taken` in number, lie at `offset` in the sequences from `sequence` on, one each.
    """

    def __init__(self, counts: dict[int, int], size: int = SIZE, padding: float = PADDING):
        self.room: dict[int, list[tuple[int, int, int]]] = {}  # free tokens: ranges (first sequence, count, capacity)
        self.slots: list[tuple[int, ...]] = []
        self.sequences = 0
        for length in sorted(counts, reverse=True):
            rank, left = 0, counts[length]
            while left:
                if max(self.room, default=0) < length:
                    self._open(-(-left // (size // length)), size)
                placed, _ = self._fill(length, rank, left, 0)
                rank, left = rank + placed, left - placed
        gaps = sum(free * n for free, packs in self.room.items() for _, n, _ in packs)
        excess = gaps - padding * sum(length * n for length, n in counts.items())
        if excess > 0:
            self._dissolve(int(-(-excess // size)))
        self.slots.sort(key=lambda x: (x[0], x[3], x[1]))  # by length, start and rank

    def _open(self, n: int, capacity: int) -> None:
        self.room.setdefault(capacity, []).append((self.sequences, n, capacity))
        self.sequences += n

    def _take(self, most: int) -> tuple[int, int, int, int]:
        """Up to `most` of the emptiest sequences: (free tokens, first sequence, count, capacity)."""
        free = max(self.room)
        first, n, capacity = self.room[free].pop()
        if n > most:
            self.room[free].append((first + most, n - most, capacity))
        elif not self.room[free]:
            del self.room[free]
        return free, first, min(n, most), capacity

    def _fill(self, length: int, rank: int, count: int, start: int) -> tuple[int, int]:
        """Put what is left from `start` on of up to `count` documents into the emptiest sequences, one each.

        Returns how many documents got a place there, and how many tokens of each.
        """
        free, first, n, capacity = self._take(count)
        taken = min(free, length - start)
        self.slots.append((length, rank, n, start, taken, first, capacity - free))
        if free > taken:
            self.room.setdefault(free - taken, []).append((first, n, capacity))
        return n, taken

    def _dissolve(self, n: int) -> None:
        """Give up the `n` emptiest sequences and cut their documents to fill the gaps of the others.

        Where those gaps do not suffice, the rest goes into sequences of 1024, 512 and so on, which need no padding.
        """
        given_up, filled = [], 0
        while n:
            free, first, count, capacity = self._take(n)
            given_up.append((first, first + count))
            filled += (capacity - free) * count
            n -= count
        given_up.sort()
        loose, slots = [], []
        for length, rank, count, start, taken, sequence, offset in self.slots:
            at, end = sequence, sequence + count
            for low, high in given_up:
                low, high = max(low, at), min(high, end)
                if low < high:
                    loose.append((length, rank + low - sequence, high - low, 0))
                    slots.append((length, rank + at - sequence, low - at, start, taken, at, offset))
                    at = high
            slots.append((length, rank + at - sequence, end - at, start, taken, at, offset))
        self.slots = [x for x in slots if x[2]]
        rest = filled - sum(free * count for free, packs in self.room.items() for _, count, _ in packs)
        for bit in range(max(rest, 0).bit_length()):
            if rest >> bit & 1:
                self._open(1, 1 << bit)
        loose.sort()
        while loose:
            length, rank, count, start = loose.pop()
            placed, taken = self._fill(length, rank, count, start)
            if placed < count:
                loose.append((length, rank + placed, count - placed, start))
            if start + taken < length:
                loose.append((length, rank, placed, start + taken))
        gone = lambda sequence: sum(high - low for low, high in given_up if high <= sequence)
        self.slots = [(*x[:5], x[5] - gone(x[5]), x[6]) for x in self.slots]
        self.sequences -= gone(self.sequences)


def token_chunks(docs: DataFrame, model: bytes, size: int = SIZE, end: int = END) -> DataFrame:
    """Documents as token ids with `end` behind them, cut every `size` ids; `nth` counts chunks of a length in a task.

    Ids are in the model's narrowest type here, as they are written and shuffled once each.
    """
    kind = id_type(model, end)

    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int64())
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "nth"]
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model)
        seen = [0] * (size + 1)
        rows, held = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encoder.encode(text.as_py()), np.uint32(end)).astype(kind)
                for start in range(0, len(ids), size):
                    part = ids[start : start + size]
                    rows.append((doc, start, len(part), part.tobytes(), len(ids), seen[len(part)]))
                    seen[len(part)] += 1
                    held += part.nbytes
                    if held > _BATCH_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
        if rows:
            yield batch_of(rows)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, _CHUNKS)


def pack_documents(docs: DataFrame, model: bytes, size: int = SIZE, end: int = END, padding: float = PADDING) -> DataFrame:
    """Where every token of every document lies in sequences of `size` tokens, one row per piece of a document.

    Columns: doc_id, start (tokens of its document before it), length, ids (little-endian unsigned 32-bit), doc_tokens (with
    the `end` id), sequence_id, and offset in that sequence. A sequence is padded to `size`, unless its length is a power of
    two. Documents of up to `size` tokens stay whole as long as padding takes no more than `padding` of all tokens.

    `model` holds the bytes of a byte-level BPE file of the tokenizers library. NULL and empty texts are a lone `end`; rows
    that repeat an id are packed as documents of their own, and NULL ids stay NULL. An empty table has no sequences.
    """
    chunks = kept(token_chunks(docs, model, size, end).withColumn("task", F.spark_partition_id()))
    run_of = (F.col("nth") / _RUN).cast("long").alias("run")
    by_task = chunks.groupBy("length", "task", run_of).agg(F.count("*").alias("n"))
    counts = {row["length"]: row["n"] for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = PackingPlan(counts, size, padding)
    slots = np.array(plan.slots, np.int64).reshape(-1, 7)
    kind = id_type(model, end)
    span = max(counts.values(), default=0) + 1
    key = lambda length, start, rank: (length * size + start) * span + rank
    slot_keys = key(slots[:, 0], slots[:, 3], slots[:, 1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, _BATCH_ROWS) for whole in batches for at in range(0, len(whole), _BATCH_ROWS)):
            length, rank = batch["length"].to_numpy().astype(np.int64), batch["rank"].to_numpy()
            row, start = np.arange(len(batch)), np.zeros(len(batch), np.int64)
            while len(row):
                slot = np.searchsorted(slot_keys, key(length[row], start, rank[row]), "right") - 1
                first, taken = slots[slot, 1], slots[slot, 4]
                piece = batch.take(pa.array(row))
                parts = zip(piece["ids"], start.tolist(), (start + taken).tolist(), strict=True)
                ids = pa.array([np.frombuffer(x.as_buffer(), kind)[a:b].astype("<u4").tobytes() for x, a, b in parts], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.array(piece["start"].to_numpy() + start), pa.array(taken), ids, piece["doc_tokens"]]
                    + [pa.array(slots[slot, 5] + rank[row] - first), pa.array(slots[slot, 6])],
                    names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )
                more = start + taken < length[row]
                row, start = row[more], (start + taken)[more]

    earlier = Window.partitionBy("length").orderBy("task", "run").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("length", "task", "run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = (F.col("before") + F.col("nth") % _RUN).alias("rank")
    ranked = chunks.select("*", run_of).join(ranks, ["length", "task", "run"]).select("doc_id", "start", "length", "ids", "doc_tokens", rank)
    return ranked.mapInArrow(run, _PIECES)


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids): the packed sequences as a trainer reads them, still without padding."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.aggregate(ordered, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"])).alias("ids"))
