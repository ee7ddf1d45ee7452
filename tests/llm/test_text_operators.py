"""Each operator against a plain version of itself, over small rows made up here; all words and credentials are invented."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from basketry.llm import contamination, line_runs, mixing, repeated_bytes, secrets, simhash, token_counts, top_k, toxicity, url_filter
from basketry.operators.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ri") for b in ("ta", "so", "vi", "na", "du", "é")]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "", ".", ",", "\n"]) for _ in range(words))


PASSAGE = prose(1, 60).replace("\n", "")
TEXTS = [
    prose(2, 200),
    prose(3, 50) + "\n" + PASSAGE + "\n" + prose(4, 50),
    "",
    None,
    PASSAGE,
    PASSAGE + " " + PASSAGE,
    "\n\n\n",
    "a" * 350,
    prose(5, 3000) + "\n" + PASSAGE + "\n" + prose(6, 3000),
    prose(2, 200),
    prose(2, 199) + " vita",
    "short",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, x, "en" if i % 3 else None, f"s{i % 2}" if i % 5 else None, len(x or "")) for i, x in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def odd(spark, docs):
    """With NULL ids, rows repeated whole, and columns named like those inside the operators."""
    rows = docs.union(docs.where("doc_id in (1, 4)")).union(docs.where("doc_id < 5").withColumn("doc_id", F.lit(None).cast("long")))
    for name in ("doc", "id", "row", "ranges", "bits", "tokens", "removed", "drawn_with", "score"):
        rows = rows.withColumn(name, F.lit("x"))
    return rows


def test_repeated_bytes_against_every_window(docs):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(data[p : p + 100])
        expected[i] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    found = {x.doc_id: x for x in repeated_bytes.remove_repeated_bytes(docs).collect()}
    assert {i: bytes(x.kept) for i, x in found.items()} == expected
    assert all(x.n_bytes - len(x.kept) == sum(r.end - r.start for r in x.removed) for x in found.values())


def test_frequent_edges_are_still_told_apart(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "FREQUENT", 2)
    texts = [prose(i + 10, 20) + PASSAGE + prose(i + 50, 20) for i in range(12)]
    found = repeated_bytes.remove_repeated_bytes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1))
    for x in found.collect():
        assert (PASSAGE.encode() in bytes(x.kept)) == (x.doc_id == 0)


def test_repeats_in_very_long_texts(spark):
    """Copies of a passage across the end of the first block, across byte 2**24 and beyond it."""
    text = np.random.default_rng(7).integers(97, 123, (1 << 24) + 5000, dtype=np.uint8)
    passage, starts = PASSAGE.encode(), [(1 << 22) - 150, (1 << 24) - 150, (1 << 24) + 2000]
    for i, start in enumerate(starts):
        copy = f"{i}{PASSAGE}{i}".encode()
        text[start - 1 : start - 1 + len(copy)] = np.frombuffer(copy, np.uint8)
    rows = spark.createDataFrame([(0, PASSAGE), (1, text.tobytes().decode())], "doc_id long, text string")
    found = {x.doc_id: x.removed for x in repeated_bytes.remove_repeated_bytes(rows).select("doc_id", "removed").collect()}
    assert found[0] == [] and [(x.start, x.end) for x in found[1]] == [(x, x + len(passage)) for x in starts]


def repeated_lines(texts: list[str | None], least: int) -> list[set[int]]:
    """Lines to remove, by trying every run of every length."""
    seen, out = set(), []
    for text in texts:
        lines, gone = (text or "").split("\n"), set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(lines[a:b])
                if sum(len(x.encode().split()) for x in run) >= least:
                    if run in seen:
                        gone |= set(range(a, b))
                    seen.add(run)
        out.append(gone)
    return out


def test_repeated_lines_against_every_run(spark):
    pick = random.Random(7)
    pool = ["", "one", "two words", "three more words", "a line of seven words in all", PASSAGE]
    texts = ["\n".join(pick.choice(pool) for _ in range(pick.randint(1, 14))) for _ in range(40)]
    found = line_runs.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4), 6)
    expected = repeated_lines(texts, 6)
    for x in found.collect():
        i = x.row.doc_id
        assert {k for r in x.removed for k in range(r.start, r.end)} == expected[i]
        assert x.text == "\n".join(line for k, line in enumerate(texts[i].split("\n")) if k not in expected[i])


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_against_all_pairs(docs):
    prints = [plain_fingerprint(x) for x in TEXTS]
    root = list(range(len(prints)))
    for _ in prints:
        for a in range(len(prints)):
            for b in range(len(prints)):
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = min(root[a], root[b])
    found = {x.doc_id: (x.fingerprint, x.component_id) for x in simhash.near_duplicate_groups(docs).collect()}
    assert found == {i: (f"{x:016x}", root[i]) for i, x in enumerate(prints)}


def test_crowded_entries_lose_no_link(spark, monkeypatch):
    pick = random.Random(4)
    base = prose(77, 400).split()
    texts = [" ".join(pick.choice(WORDS) if pick.random() < 0.01 else x for x in base) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = {tuple(x) for x in simhash.near_duplicate_groups(docs).collect()}
    monkeypatch.setattr(simhash, "ENTRY", 10)
    assert {tuple(x) for x in simhash.near_duplicate_groups(docs).collect()} == whole
    assert 1 < len({x[1] for x in whole}) and len({x[2] for x in whole}) < len(texts)


def test_fingerprints_within_reach_always_meet():
    pick = np.random.default_rng(3)
    base = pick.integers(0, 1 << 63, 50, dtype=np.uint64)
    for a in base:
        flips = pick.choice(64, 3, replace=False)
        b = a ^ np.bitwise_or.reduce(np.uint64(1) << flips.astype(np.uint64))
        parts = [((a ^ b) >> np.uint64(first)) & np.uint64((1 << width) - 1) for first, width in simhash.segments(3)]
        assert min(int(x).bit_count() for x in parts) <= 1
        assert len(simhash.linked(np.array([a, b]), 3)) == 1


def test_connected_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(30, x) for x in range(31, 40)] + [(50, 50)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {x.node: x.root for x in found} == {i: 1 for i in range(2, 21)} | {i: 30 for i in range(31, 40)}


def test_contained_items_against_exact_shingles(spark, docs):
    words = PASSAGE.split()
    items = [PASSAGE, " ".join(words[:30]), " ".join([*words[:28], "other", "end"]), prose(99, 40), "too short", None, " ".join(words[:15] + WORDS[:15])]
    shingles = lambda text: {tuple(w[i : i + 5]) for w in [re.findall(r"[^\W_]+", (text or "").lower())] for i in range(len(w) - 4)}
    expected = set()
    for d, text in enumerate(TEXTS):
        for i, item in enumerate(items):
            wanted = shingles(item)
            if wanted and len(wanted & shingles(text)) >= 0.8 * len(wanted):
                expected.add((d, i, len(wanted), len(wanted & shingles(text))))
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {tuple(x)[:4] for x in contamination.contained_items(docs, table).collect()} == expected
    assert {x[:2] for x in expected} >= {(8, 0), (8, 1), (8, 2)}


def test_items_are_found_in_any_script(spark):
    """Made-up items, and the same words set with other dashes, quotes and spaces."""
    chinese = "春天的风吹过山谷和河流带来新的消息"
    items = ["one two three four five six seven", chinese, "раз два три четыре пять шесть семь"]
    texts = [
        "x “one two—three” four\u00a0five\u3000six… seven y",
        f"前面的话，{chinese[:9]}、{chinese[9:]}。后面",
        "«Раз», два – три… четыре, ПЯТЬ „шесть“ семь!",
        "one-two three; four five",
        "春天的风很冷，山谷里没有河流，也没有消息",
    ]
    table = lambda rows, key: spark.createDataFrame(list(enumerate(rows)), f"{key} long, text string")
    found = contamination.contained_items(table(texts, "doc_id"), table(items, "item_id")).collect()
    assert {tuple(x)[:2] for x in found} == {(0, 0), (1, 1), (2, 2)}
    assert all(x.containment == 1 for x in found)


def test_items_beyond_one_block_are_searched_in_several(spark, docs, monkeypatch):
    items = spark.createDataFrame([(i, " ".join(PASSAGE.split()[i : i + 20])) for i in range(30)], "item_id long, text string")
    whole = {tuple(x) for x in contamination.contained_items(docs, items).collect()}
    monkeypatch.setattr(contamination, "SHINGLES_AT_ONCE", 100)
    assert {tuple(x) for x in contamination.contained_items(docs, items).collect()} == whole != set()


def test_token_counts_equal_the_library(spark):
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    pick = random.Random(1)
    parts = [" ", "  ", "\n", "▁", "the", "a", "é", "<s>", "\t", "12", "\u3000", "😀", "under", "stand"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 12))) for _ in range(3000)] + TEXTS
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model, 100).collect()
    for x in found:
        n = len(library.encode(texts[x.doc_id] or ""))
        assert (x.n_tokens, x.over_limit, x.n_bytes) == (n, n > 100, len((texts[x.doc_id] or "").encode()))


def test_secrets_need_company(spark):
    key = "AKIA" + "ABCDEFGHIJKLMNOP"  # made up
    texts = [f"PassWord = 'abc123' and {key}", "mail jo@example.com", "jo@example.com uses password: hunter22", "token=abc", "x " + "0a" * 12, None]
    found = {x.doc_id: [tuple(s) for s in x.spans] for x in secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {0: [("assign", 0, 18), ("access", 24, 44)], 1: [], 2: [("login", 0, 14), ("assign", 20, 38)], 3: [], 4: [("hex", 2, 26)], 5: []}


def test_long_endpoints_end_where_they_end(spark):
    url = "https://example.com/" + "a" * 5000  # made up, as is the login
    found = secrets.find_secrets(spark.createDataFrame([(0, f"{url} jo@example.com password: hunter22")], "doc_id long, text string")).first()
    assert ("endpoint", 0, len(url)) in [tuple(x) for x in found.spans]


@pytest.mark.parametrize("clustered", [False, True])
def test_top_k_against_all_products(spark, monkeypatch, clustered):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 100)
    monkeypatch.setattr(top_k, "QUERY_ROWS", 7)
    pick = np.random.default_rng(5)
    rows = pick.integers(-3, 4, (400, 5)) * (pick.integers(0, 50, (400, 1)) if clustered else 1)
    table = spark.createDataFrame([(i, [x / 256 for x in r]) for i, r in enumerate(rows.tolist())] + [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0]), (902, [math.nan] * 5)], "vec_id long, embedding array<double>")
    vectors = top_k.whole_vectors(table, "embedding")
    found = top_k.highest_products(vectors, vectors.where("vec_id % 20 = 0"), 5).collect()
    expected = []
    for q in range(0, 400, 20):
        best = sorted((-int(rows[q] @ rows[i]), i) for i in range(400) if i != q)[:5]
        expected += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(tuple(x) for x in found) == expected


def test_toxic_words_are_learned_and_located(spark):
    bad = ["grumbo", "snarfle"]
    pick = random.Random(2)
    rows, labels = [], []
    for i in range(400):
        words = [pick.choice(WORDS) for _ in range(80)]
        if i % 4 == 0:
            words[30:36] = pick.choices(bad, k=6)
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    docs, known = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit_toxic_words(docs, known, F.col("doc_id") < 300)
    found = [x for x in toxicity.score_toxicity(docs, model).collect() if x.doc_id >= 300]
    assert all((x.score >= toxicity.THRESHOLD) == (x.doc_id % 4 == 0) for x in found)
    assert all(x.passages[0].start == 30 and x.passages[0].end == 36 for x in found if x.doc_id % 4 == 0)


def test_mixing_meets_its_targets(spark):
    rows = [(i, prose(i, 20 + i % 7).replace("\n", " "), "en" if i % 10 else "de", "big" if i % 3 else "small", 0) for i in range(6000)]
    docs = spark.createDataFrame(rows, DOCS)
    topics = {"x": 0.5, "y": 0.5}
    topic = F.when(F.col("doc_id") % 4 == 0, "x").otherwise("y")
    found = mixing.mix_documents(docs, {"en": 0.7, "de": 0.3}, topics, topic, source_power=0.0, share=0.2)
    weighed = found.agg(*(F.sum(F.when(c, mixing.word_count(F.col("text"))).otherwise(0)) / F.sum(mixing.word_count(F.col("text"))) for c in (F.col("lang") == "de", topic == "x", F.col("source") == "big"))).first()
    assert np.allclose(list(weighed), [0.3, 0.5, 0.5], atol=0.05)
    assert sorted(found.columns) == sorted([*docs.columns, "drawn_with"])


def test_url_rules_and_words(spark):
    rows = [(i, f"http://{'cheap-pills' if i % 5 == 0 else 'quiet-garden'}.example.com/en/{i}", "<title>Cheap pills, quiet garden</title>") for i in range(50)]
    rows += [(100, "http://cheappills.example.com/x", None), (101, "http://A.Example.NET/en/1?q", None), (102, "https://example.net?x", None), (103, None, None), (104, "no host", None), (105, "x://notexample.net/", None), (106, "http://quietgarden.example.org/fr/", None)]
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    found = {x.page_id: x for x in url_filter.filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert (found[100].host_words, found[100].verdict) == (["cheap", "pills", "example", "com"], "block")
    assert (found[0].verdict, found[1].verdict) == ("block", "allow")
    assert (found[101].host, found[101].path, found[101].rule, found[101].verdict) == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert [(found[i].host, found[i].path, found[i].rule) for i in (102, 103, 104)] == [("example.net", "", None), ("", "", None), ("", "", None)]
    assert (found[105].rule, found[106].rule) == ("net/", "org/fr/")


def test_names_on_many_pages_are_still_split(spark):
    """The pages are made up: one site has most of them and prints its name on each."""
    rows = [(i, f"http://freebets.example.com/{i}", "<title>FreeBets</title><p>Free tips") for i in range(300)]
    rows += [(i, f"http://garden{i}.example.net/", "<p>All bets are off, but entry to the garden is free; n et n et") for i in range(300, 400)]
    found = {x.page_id: x for x in url_filter.filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), {}).collect()}
    assert (found[0].host_words, found[0].verdict) == (["free", "bets", "example", "com"], "block")
    assert (found[300].host_words, found[300].verdict) == (["garden", "example", "net"], "allow")


def test_rare_words_weigh_in_large_vocabularies(spark):
    """100,500 made-up words that are all more frequent than the listed one."""
    letters = "bcdfghjklmnpqrstvwxz"
    words = ["".join(letters[i // 20**k % 20] for k in range(5)) for i in range(100_500)]
    rows = [(i, "http://garden/" + "-".join(words), "") for i in range(3)] + [(i, "http://viagra/", "") for i in (3, 4)]
    found = url_filter.filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), {}).select("page_id", "verdict")
    assert {x.page_id: x.verdict for x in found.collect()} == {0: "allow", 1: "allow", 2: "allow", 3: "block", 4: "block"}


def test_odd_rows_give_whole_results(odd):
    n = odd.count()
    assert repeated_bytes.remove_repeated_bytes(odd).count() == n
    assert line_runs.remove_repeated_lines(odd).count() == n
    assert secrets.find_secrets(odd).count() == n
    groups = simhash.near_duplicate_groups(odd).collect()
    assert len(groups) == n and all(x.component_id is not None for x in groups)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_keep_columns_and_take_any_rows(spark, odd, tmp_path, name, stage):
    spark.createDataFrame([(1, 1, 0), (2, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, PASSAGE), (1, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for rows in (odd, odd.limit(0)):
        found = stage(spark, rows, str(tmp_path))
        assert sorted(found.columns) == sorted(rows.columns)
        assert Counter(x.doc_id for x in found.collect()) <= Counter(x.doc_id for x in rows.collect())


def test_stages_drop_what_they_should(spark, docs, tmp_path):
    spark.createDataFrame([(0, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    ids = lambda stage: {x.doc_id for x in stage(spark, docs, str(tmp_path)).collect()}
    assert ids(corpus_pipeline.drop_benchmark_leaks) == set(range(12)) - {1, 4, 5, 8}
    assert 9 not in ids(corpus_pipeline.drop_near_duplicates)
    assert {0, 1, 2, 3, 11} <= ids(corpus_pipeline.drop_repeated_lines)


@pytest.mark.parametrize("labels", [[], [(1, 1, 0), (2, 1, 0)], [(1, 1, 1)], [(1, None, None)]])
def test_nothing_is_toxic_without_labels_of_both_kinds(spark, docs, tmp_path, caplog, labels):
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == len(TEXTS)
    assert "no text will count as toxic" in caplog.text


def test_the_toxicity_stage_drops_all_that_count_as_toxic(spark, docs, tmp_path, monkeypatch):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(toxicity, "score_toxicity", lambda docs, model: docs.select("doc_id", (F.col("doc_id") / 10).alias("score")))
    assert {x.doc_id for x in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()} == {0, 1, 2}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert repeated_bytes.remove_repeated_bytes(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0
    assert contamination.contained_items(docs, items).count() == contamination.contained_items(none, items).count() == 0
    assert toxicity.score_toxicity(docs, toxicity.fit_toxic_words(none, labels)).count() == len(TEXTS)
    vectors = top_k.whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"), "embedding")
    assert top_k.highest_products(vectors, vectors, 5).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filter.filter_urls(pages, {"net/": "block"}).count() == 0
