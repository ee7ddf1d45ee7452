"""Packing, the filter audit and hard negatives against plain versions of themselves; all texts and vectors are made up."""

from __future__ import annotations

import os
import random
import re
from itertools import permutations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketry.llm import filter_audit, hard_negatives, packing, term_matrix, top_k
from basketry.llm.bit_codes import CodedQuery, encode
from basketry.llm.byte_bpe import ByteEncoder
from basketry.sources.intermediate import kept


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_bytes()


def wasted(total: int, size: int) -> int:
    return size - total if total & (total - 1) else 0


@settings(max_examples=200, deadline=None)
@given(st.sampled_from([8, 64, 2048]).flatmap(lambda size: st.tuples(st.just(size), st.dictionaries(st.integers(1, size), st.integers(1, 60), max_size=9))))
def test_plans_place_every_token_once(drawn):
    size, counts = drawn
    plan = packing.PackingPlan(counts, size)
    packs, docs = {}, {}
    for length, rank, count, start, taken, sequence, offset in plan.slots:
        for i in range(count):
            packs.setdefault(sequence + i, []).append((offset, taken))
            docs.setdefault((length, rank + i), []).append((start, taken))
    assert set(docs) == {(length, i) for length, n in counts.items() for i in range(n)} and set(packs) == set(range(plan.sequences))
    ends = {}
    for whole, pieces in [*docs.items(), *packs.items()]:
        at = 0
        for start, taken in sorted(pieces):
            assert start == at
            at += taken
        ends[whole] = at
    assert all(ends[doc] == doc[0] for doc in docs) and all(ends[x] <= size for x in packs)
    assert sum(wasted(ends[x], size) for x in packs) <= packing.PADDING * sum(length * n for length, n in counts.items())


def test_plans_do_not_grow_with_the_corpus():
    plan = packing.PackingPlan({2048: 10**12, 1500: 10**12, 1100: 10**11, 30: 5})
    assert len(plan.slots) < 100 and plan.sequences > 1.7 * 10**12


def test_ids_equal_the_library(model):
    pick = random.Random(3)
    parts = [" ", "  ", "\n", "'s", "the", "a", "É", "<|endoftext|>", "\t", "12", "　", "😀", "中文", "\x85", "_", "..."]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 15))) for _ in range(3000)]
    texts += [" " * 1_200_000 + "x", "ab1" * 50_000, "".join(map(chr, range(0x2FFF)))]
    fast, library = ByteEncoder(model), Tokenizer.from_str(model.decode())
    for text in texts:
        assert fast.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("size", [16, 2048])
def test_packed_documents_come_back_whole(spark, model, size, monkeypatch):
    monkeypatch.setattr(packing, "_RUN", 3)
    texts = [None, "", "one two three " * 900, "same text here", "a <|endoftext|> b", *["the same document again"] * 40, *(f"word {i} " * (i % 30) for i in range(90))]
    rows = spark.createDataFrame([(i, x, "x", "x") for i, x in enumerate(texts)] + [(3, "same text here", "x", "x"), (None, "no id", "x", "x")], "doc_id long, text string, length string, task string")
    pieces = packing.pack_documents(rows.repartition(5), model, size).cache()
    library = Tokenizer.from_str(model.decode())
    found = {}
    for x in pieces.orderBy("start").collect():
        assert len(x.ids) == 4 * x.length
        found.setdefault(x.doc_id, []).append(x)
    for i, text in enumerate(texts):
        if i != 3:
            ids = np.frombuffer(b"".join(x.ids for x in found[i]), "<u4").tolist()
            assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1] and {x.doc_tokens for x in found[i]} == {len(ids)}
    assert sum(x.length for x in found[3]) == 2 * found[3][0].doc_tokens and None in found
    whole = {x.sequence_id: len(x.ids) // 4 for x in packing.sequences(pieces).collect()}
    assert max(whole.values()) <= size and sum(whole.values()) == sum(x.length for v in found.values() for x in v)
    assert sum(wasted(x, size) for x in whole.values()) <= 0.01 * sum(whole.values())


AUDITED = [
    ("Plain words " * 60, "en"),
    ("Plain words " * 60, "en"),
    (" ".join(f"w{i}" for i in range(120)), "en"),
    (" ".join(f"W{i}" for i in range(120)) + " $", "de"),
    ("SHOUT\x0b# é", None),
    ("", "en"),
    (None, ""),
    ("", "fr"),
    (" ".join(f"w{i}" for i in range(80)) + " w1" * 20, "de"),
    (" ".join(f"w{i}" for i in range(79)) + " w1" * 21, "de"),
    ("ABcdefghij klmnopqrs", "de"),
    ("ABCdefghij klmnopqrs", "de"),
]


def test_filters_in_every_order(spark, monkeypatch):
    monkeypatch.setattr(term_matrix, "SHARD_BYTES", 500)
    monkeypatch.setattr(term_matrix, "SEGMENT_BYTES", 1200)
    docs = spark.createDataFrame([(i, text, lang, "x") for i, (text, lang) in enumerate(AUDITED)], "doc_id long, text string, lang string, id string")
    labels = spark.createDataFrame([(0, 1, 0), (1, 1, 1), (3, 0, 1), (11, None, 1), (11, 1, None), (99, 1, 1)], "doc_id long, quality int, toxic int")
    good, toxic = {0, 1, 11}, {1, 3, 11}
    parts, seen = {}, set()
    for i, (text, lang) in enumerate(AUDITED):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [len(words) < 100, len(set(words)) < 0.8 * len(words), len(re.findall("[A-Z]", text)) > 0.1 * len(text), bool(set("#$%&*|") & set(text)), text in seen]
        seen.add(text)
        parts.setdefault(lang or "", {})[i] = {letter for letter, failing in zip("ABCDE", fails, strict=True) if failing}
    expected, shares = {}, {}
    for part, rows in parts.items():
        for order in permutations("ABCDE"):
            left = dict(rows)
            for step, letter in enumerate(order, 1):
                removed = {i for i, x in left.items() if letter in x}
                left = {i: x for i, x in left.items() if i not in removed}
                failing = sum(letter in x for x in rows.values())
                expected[part, "".join(order), step] = (len(left), len(removed), failing - len(removed), sum(x == {letter} for x in rows.values()), len(removed & good), len(removed & toxic))
                shares[part, letter] = shares.get((part, letter), 0) + len(removed)
    found = filter_audit.filter_interactions(filter_audit.failed_filters(docs.repartition(3)), labels).collect()
    assert {tuple(x)[:3]: tuple(x)[3:] for x in found} == {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    assert len(found) == 600 * len(parts)


def test_the_matrix_numbers_words_alike_in_all_shards(spark, monkeypatch):
    monkeypatch.setattr(term_matrix, "SHARD_BYTES", 1)
    monkeypatch.setattr(term_matrix, "SEGMENT_BYTES", 6)
    monkeypatch.setattr(term_matrix, "_WORDS_AT_ONCE", 2)
    texts = ["a b a", "", "b c\tc\nc", "a b a", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select(F.struct("doc_id").alias("row"), "text")
    entries = {}
    for shard in term_matrix.term_matrix(docs.repartition(2)).collect():
        for i, row in enumerate(shard.rows):
            span = slice(shard.starts[i], shard.starts[i + 1])
            entries[row.doc_id] = dict(zip((shard.terms or [])[span], shard.counts[span], strict=True))
    assert sorted(map(sorted, (x.values() for x in entries.values()))) == [[], [], [1, 1], [1, 2], [1, 3]]
    assert set(entries[0]) & set(entries[2]) == {k for k, n in entries[0].items() if n == 1} and len(set().union(*entries.values())) == 4


def test_few_shards_are_read_from_disk_at_once(spark, monkeypatch):
    monkeypatch.setattr(term_matrix, "SHARD_BYTES", 1)
    written = []
    monkeypatch.setattr(term_matrix, "kept", lambda *given: written.append(kept(*given)) or written[-1])
    docs = spark.range(40).select(F.struct("id").alias("row"), F.concat(F.lit("word "), "id").alias("text")).coalesce(1)
    assert term_matrix.row_totals(term_matrix.term_matrix(docs)).where("n_words = 2 and n_terms = 2").count() == 40
    files = [pq.ParquetFile(x.removeprefix("file:")).metadata for x in written[0].inputFiles()]
    assert max(x.row_group(i).num_rows for x in files for i in range(x.num_row_groups)) <= 4


def test_repeated_rows_and_empty_tables_in_the_audit(spark):
    rows = [(1, "same", "en"), (1, "same", "en"), (None, "other", "en"), (2, "other", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    failed = {(x.doc_id, x.failed) for x in filter_audit.failed_filters(docs).collect()}
    assert failed == {(1, "A"), (None, "A"), (2, "AE")}
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(filter_audit.failed_filters(docs.limit(0)), labels).count() == 0


def test_intervals_hold_the_product():
    pick = np.random.default_rng(11)
    for size in (1, 5, 64, 100):
        rows = pick.integers(-300, 300, (500, size)) * pick.integers(0, 3, (500, 1))
        codes = encode(rows.astype(float))
        for query in rows[:20]:
            levels, answer, seen = CodedQuery(query.astype(float)).intervals(*codes), None, 0
            while seen < codes[0].shape[1]:
                low, high = levels.send(answer)
                assert (low <= rows @ query).all() and (rows @ query <= high).all()
                answer, seen = np.arange(len(rows)), seen + 1


@pytest.mark.parametrize("spread", [1, 40])
def test_hard_negatives_against_all_products(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 90)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 6)
    pick = np.random.default_rng(spread)
    rows = pick.integers(-2, 5, (300, 6)) * pick.integers(1, spread + 1, (300, 1))
    rows[100:160] = rows[100]
    labels = pick.integers(0, 3, 300)
    odd = [(900, None, 1), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (902, [9.0] * 6, None), (None, [9.0] * 6, 1), (0, [x / 256 for x in rows[0].tolist()], int(labels[0]))]
    table = spark.createDataFrame([(i, [x / 256 for x in r], int(k)) for i, (r, k) in enumerate(zip(rows.tolist(), labels, strict=True))] + odd, "vec_id long, embedding array<double>, label int")
    vectors = top_k.whole_vectors(table, "embedding", others=("label",))
    expected = set()
    for a in range(0, 300, 15):
        scores = rows @ rows[a]
        order = sorted(range(300), key=lambda i: (-scores[i], i))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fitting = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            expected |= {(a, p, rank, i, int(scores[p]), int(scores[i])) for rank, i in enumerate(fitting, 1)}
    found = hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 15 = 0")).collect()
    assert {tuple(x) for x in found} == expected and len(found) == len(expected)
    assert hard_negatives.hard_negatives(vectors.limit(0), vectors).count() == 0
