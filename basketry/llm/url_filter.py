"""Block and allow lists for URLs, and a classifier for the hosts that no list names.

Hosts run words together (`cheappills`). A unigram model of the words in the running text of pages splits them by Viterbi
search into the most likely words. URLs do not take part in it, since a name that many of them share would then pass for
a word of its own. Multinomial naive Bayes then weighs the words of host and
path. It learns from the pages themselves: those whose host holds a listed word are examples of what to block, so words
that keep such company count against a URL as well. All counts stay tables, so every word has its weight however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.sources.intermediate import kept

BLOCK, ALLOW = "block", "allow"

#: Words that mark a host as unwanted.
BLOCK_WORDS = ("adult", "ads", "bets", "casino", "pills", "porn", "spam", "viagra")

#: Letters of the longest word that a name is split into.
LONGEST = 24

#: Scripts, styles, comments, tags and character references; what is left open runs to the end of the page.
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1|\z)|<!--.*?(?:-->|\z)|<[a-z/!?][^>]*+(?:>|\z)|&#?[a-z0-9]+;"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def likeliest_words(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Cut a name in lower-case letters into its most likely words; unknown stretches cost more the longer they are."""
    costs, unseen = {word: math.log(total / n) for word, n in counts.items()}, math.log(total * 10)
    best, cut = [0.0], [0]
    for end in range(1, len(name) + 1):
        low, at = math.inf, 0
        for start in range(max(0, end - LONGEST), end):
            word = name[start:end]
            cost = best[start] + costs.get(word, unseen + 2.5 * len(word))
            if cost < low:
                low, at = cost, start
        best.append(low)
        cut.append(at)
    words, end = [], len(name)
    while end:
        words.append(name[cut[end] : end])
        end = cut[end]
    return words[::-1]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty where the URL is NULL or has no `://`."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both NULL where none does.

    A rule is a host and the start of a path, such as `example.org/en/`. It fits the host and all hosts below it.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda x: (len(x), x)):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def running_words(pages: DataFrame, block_words: Sequence[str]) -> DataFrame:
    """How often each word of a-z stands in the running text of all pages (word, n); listed words count once more.

    Sites like to print their own name, so a word that is a whole label of the page's host does not count there.
    """
    text = F.regexp_replace(F.coalesce("html", F.lit("")), _MARKUP, " ")
    words = pages.select(F.split("host", "[.]").alias("labels"), F.explode(F.split(F.lower(text), r"[^\p{L}\p{M}]+")).alias("word"))
    words = words.where(F.col("word").rlike(f"^[a-z]{{1,{LONGEST}}}$") & ~F.array_contains("labels", F.col("word"))).select("word")
    listed = pages.sparkSession.createDataFrame([(x,) for x in block_words], "word string")
    return words.union(listed).groupBy("word").agg(F.count("*").alias("n"))


def _split(total: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, known = (x.to_pylist() for x in batch.columns)
            words = [likeliest_words(name, {x["word"]: x["n"] for x in found}, total) for name, found in zip(names, known, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.string()))], names=["name", "words"])

    return run


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """The words of each distinct name (name, words), by `counts` (word, n); each name meets only the words it contains."""
    total = counts.agg(F.sum("n")).first()[0] or 1
    size = F.length("name")
    pieces = F.transform(F.sequence(F.lit(1), size), lambda i: F.transform(F.sequence(F.lit(1), F.least(F.lit(LONGEST), size - i + 1)), lambda n: F.col("name").substr(i, n)))
    known = names.distinct().select("name", F.explode(F.array_distinct(F.flatten(pieces))).alias("word")).join(counts, "word", "left")
    found = F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n")))
    return known.groupBy("name").agg(found.alias("known")).mapInArrow(_split(total), "name string, words array<string>")


def url_words(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """Words of every URL that has any (url, host_words, path_words), in order; top-level domains such as `net` stay whole."""
    names = lambda part: F.regexp_extract_all(F.lower(part), F.lit("[a-z]+"), F.lit(0))
    top = lambda i: F.col("host").contains(".") & (i == F.size(names("host")) - 1)
    in_host = F.transform(names("host"), lambda x, i: F.struct(F.lit(True).alias("in_host"), top(i).alias("whole"), x.alias("name")))
    in_path = F.transform(names("path"), lambda x: F.struct(F.lit(False).alias("in_host"), F.lit(False).alias("whole"), x.alias("name")))
    placed = urls.select("url", F.posexplode(F.concat(in_host, in_path)).alias("place", "x")).select("url", "place", "x.*")
    found = placed.join(kept(split_names(placed.select("name"), counts)), "name")
    found = found.withColumn("words", F.when(F.col("whole"), F.array("name")).otherwise(F.col("words")))
    found = found.groupBy("url").agg(F.sort_array(F.collect_list(F.struct("place", "in_host", "words"))).alias("found"))
    words = lambda wanted: F.flatten(F.transform(F.filter("found", lambda x: x["in_host"] == wanted), lambda x: x["words"]))
    return found.select("url", words(True).alias("host_words"), words(False).alias("path_words"))


def weigh_urls(urls: DataFrame, words: DataFrame, block_words: Sequence[str] = BLOCK_WORDS) -> DataFrame:
    """Per URL (host, path, host_words, score): the log-odds for blocking of naive Bayes over all its words.

    URLs whose host holds a listed word are the examples to block, all others those to allow; each counts once a page.
    """
    none = F.array().cast("array<string>")
    listed = F.array(*map(F.lit, block_words)).cast("array<string>")
    urls = urls.join(words, "url", "left").withColumns({x: F.coalesce(x, none) for x in ("host_words", "path_words")})
    urls = kept(urls.withColumn("bad", F.when(F.arrays_overlap("host_words", listed), F.col("pages")).otherwise(0)))
    single = urls.select("url", "pages", "bad", F.explode(F.concat("host_words", "path_words")).alias("word"))
    counts = kept(single.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("pages").alias("every")))
    size, bad, every = counts.agg(F.count("*"), F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("every"), F.lit(0))).first()
    pages = urls.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("pages"), F.lit(0))).first()
    prior = math.log((pages[0] + 1) / (pages[1] - pages[0] + 1))
    odds = F.log((F.col("bad") + 1) / (bad + size + 1)) - F.log((F.col("every") - F.col("bad") + 1) / (every - bad + size + 1))
    weights = single.select("url", "word").join(counts.select("word", odds.alias("odds")), "word").groupBy("url")
    weights = weights.agg(F.sort_array(F.collect_list("odds")).alias("odds"))  # sorted, as sums depend on the order
    score = F.aggregate(F.coalesce("odds", F.array().cast("array<double>")), F.lit(prior), lambda x, y: x + y)
    return urls.join(weights, "url", "left").select("host", "path", "host_words", score.alias("score"))


def filter_urls(pages: DataFrame, rules: Mapping[str, str], block_words: Sequence[str] = BLOCK_WORDS) -> DataFrame:
    """Per page (page_id, host, path, rule, verdict, host_words, score): whether to block or allow its URL.

    The longest fitting rule decides; where none fits, a URL is blocked if its `score`, the log-odds of naive Bayes, is
    over 0. `pages` needs page_id, url and html (for its running text). URLs without a host have no words and are allowed
    unless most pages are blocked. Equal URLs get the same verdict.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"), "html")
    urls = kept(parts.groupBy("host", "path").agg(F.count("*").alias("pages")).withColumn("url", F.monotonically_increasing_id()))
    words = url_words(urls, kept(running_words(parts, block_words)))
    rule, ruled = matching_rule(F.col("host"), F.col("path"), rules)
    judged = parts.select("page_id", "host", "path").join(kept(weigh_urls(urls, words, block_words)), ["host", "path"])
    verdict = F.coalesce(ruled, F.when(F.col("score") > 0, BLOCK).otherwise(ALLOW))
    return judged.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), "host_words", "score")
