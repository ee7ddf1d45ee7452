"""Near-duplicate groups by SimHash, found through deletion-variant signatures.

A 64-bit fingerprint is cut into so few segments that, of two fingerprints within the allowed distance, one segment
differs by at most one bit. Every segment is indexed once for each of its bits, with that bit left out. Two fingerprints
within reach then share at least one entry, which an equality exchange brings together, and whole fingerprints are
compared there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.blocks import given_id, group_starts, known_id
from basketry.llm.rolling import mix
from basketry.operators.components import connected_components
from basketry.sources.intermediate import kept

SHINGLE = 3
DISTANCE = 3

#: Most fingerprints under one index entry that a task compares at once, about; larger entries are dealt out in pairs of
#: parts.
ENTRY = 50_000

_SEED = 42
_EACH_BYTE = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of the hashes."""
    counts = np.zeros(64, np.int64)
    for a in range(0, len(hashes), 255):
        part = hashes[a : a + 255]
        for bit in range(8):  # eight counters fit one word, as long as they count to 255 at most
            sums = ((part >> np.uint64(bit)) & _EACH_BYTE).sum(dtype=np.uint64)
            counts[bit::8] += np.frombuffer(int(sums).to_bytes(8, "little"), np.uint8)
    return sum(1 << i for i in np.flatnonzero(counts * 2 > len(hashes)).tolist())


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """SimHash of the text's word shingles: A-Z lower-cased, words divided by ASCII white space."""
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(line, _SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.append(0, ends[:-1]).tolist()
    digest = xxhash.xxh64_intdigest
    count = len(words) - shingle + 1
    pairs = zip(starts, (ends[shingle - 1 :] - 1).tolist(), strict=False)
    return majority_bits(np.fromiter((digest(line[a:b], _SEED) for a, b in pairs), np.uint64, count))


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(x.as_py(), shingle) for x in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc", "bits"])

    return run


def segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of the fewest segments of which one differs by at most one bit."""
    count = distance // 2 + 1
    cuts = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _variants(distance: int):
    """(entry, bits): for each segment and each of its bits, the segment without that bit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy().view(np.uint64)
            for number, (first, width) in enumerate(segments(distance)):
                part = (bits >> np.uint64(first)) & np.uint64((1 << width) - 1)
                for bit in range(width):
                    below = part & np.uint64((1 << bit) - 1)
                    above = (part >> np.uint64(bit + 1)) << np.uint64(bit)
                    entry = mix(mix(above | below) + np.uint64(64 * number + bit))
                    yield pa.RecordBatch.from_arrays([pa.array(entry.view(np.int64)), batch.column(0)], names=["entry", "bits"])

    return run


def linked(bits: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what pairs within `distance` connect, at most one for each member.

    A search from member to member compares each only with those not reached yet, so a dense group takes few steps.
    """
    found = []
    left = bits
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue = [root]
        while queue and len(left):
            one = queue.pop()
            near = np.bitwise_count(left ^ one) <= distance
            if near.any():
                reached = left[near]
                found.append((reached, np.full(len(reached), root)))
                queue.extend(reached)
                left = left[~near]
    return found


def _links(distance: int):
    """Reads (entry, bits) sorted by entry; an entry may run on from one batch to the next."""

    def groups(entry: np.ndarray, bits: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        heads = group_starts(entry)
        sizes = np.diff(np.append(heads, len(entry)))
        two = heads[sizes == 2]
        near = two[np.bitwise_count(bits[two] ^ bits[two + 1]) <= distance]
        found = [(bits[near], bits[near + 1])]
        for a, n in zip(heads[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            found += linked(bits[a : a + n], distance)
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            entry, bits = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if not len(entry):
                continue
            if entry[0] == entry[-1]:
                held.append((entry, bits))
                continue
            cut = int(np.searchsorted(entry, entry[-1], "left"))
            held.append((entry[:cut], bits[:cut]))
            yield from _link_batch(groups(*(np.concatenate(x) for x in zip(*held, strict=True))))
            held = [(entry[cut:], bits[cut:])]
        if held:
            yield from _link_batch(groups(*(np.concatenate(x) for x in zip(*held, strict=True))))

    return run


def _link_batch(found: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
    if len(a):
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _spread(variants: DataFrame) -> DataFrame:
    """Split crowded index entries into parts and bring every two parts together under an entry of their own."""
    counts = variants.groupBy("entry").count().where(F.col("count") > ENTRY)
    crowded = kept(counts.select("entry", F.ceil(F.col("count") / ENTRY).alias("parts")))
    if crowded.isEmpty():
        return variants
    part = F.pmod(F.xxhash64("bits"), F.col("parts"))
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    pairs = F.transform(every, lambda other: F.xxhash64("entry", F.least(part, other), F.greatest(part, other)))
    entries = F.explode(F.coalesce(pairs, F.array("entry")))
    return variants.join(crowded, "entry", "left").select(entries.alias("entry"), "bits")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Per document (doc_id, fingerprint, component_id): its SimHash and the smallest id it is linked to.

    A fingerprint has a bit set where over half of the XXH64 hashes (seed 42) of the text's shingles have it, repeats
    included. Texts with fewer words make one shingle; texts without words have fingerprint 0, linked like any other.
    Fingerprints that differ in at most `distance` bits are linked, and links carry on from document to document.

    Equal fingerprints count as one node, so thousands of copies cost one row in the index. NULL texts count as empty.
    A NULL id joins its group but names it only if no other id is there. Every row of a repeated id gets a result.
    """
    texts = docs.select(known_id("doc_id").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    prints = kept(texts.mapInArrow(_fingerprints(shingle), "doc long, bits long"))
    # A few bytes here become 64 rows each, so their number of tasks must not follow their size. Dealt out by the plain
    # column, the rows would stay where distinct() left them, which may be a single task.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = prints.select("bits").distinct().repartition(tasks, F.xxhash64("bits"))
    links = (
        _spread(nodes.mapInArrow(_variants(distance), "entry long, bits long"))
        .repartition("entry")
        .sortWithinPartitions("entry", "bits")
        .mapInArrow(_links(distance), "a long, b long")
    )
    roots = connected_components(links)
    member = prints.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select("doc", "bits", F.coalesce("root", "bits").alias("root"))
    # kept apart, so that the join below can split a group that holds many documents
    smallest = kept(member.groupBy("root").agg(F.coalesce(F.min(given_id("doc")), F.min("doc")).alias("component")))
    return member.join(smallest, "root").select(
        given_id("doc").alias("doc_id"),
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        given_id("component").alias("component_id"),
    )
