"""Mixing documents to target shares of sources, languages and topics.

Iterative proportional fitting weighs tokens until every marginal meets its target; documents are then drawn with
probabilities in proportion to those weights. All work is in DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.sources.intermediate import kept

OTHER = "other"

#: Sources get their share of tokens to this power: below 1, small ones weigh more than their size.
SOURCE_POWER = 0.7
LANGUAGES = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.10, OTHER: 0.05}
TOPICS = {"table": 0.1, "long": 0.6, "short": 0.3}

#: Share of all tokens that the sample holds.
SHARE = 0.5

#: Fitting ends when no marginal is further from its target than this, or after so many turns.
TOLERANCE = 1e-4
TURNS = 60

_GRID = 64


def word_count(text: Column) -> Column:
    """Words divided by single spaces or line feeds; none in an empty text."""
    gaps = F.octet_length(text) - F.octet_length(F.replace(F.replace(text, F.lit(" "), F.lit("")), F.lit("\n"), F.lit("")))
    return F.when(F.octet_length(text) > 0, gaps + 1).otherwise(0).cast("long")


def text_topic(text: Column) -> Column:
    """A coarse topic by form: tables, and long and short running text."""
    return F.when(F.contains(text, F.lit(" | ")), "table").when(F.octet_length(text) >= 2000, "long").otherwise("short")


def _listed(value: Column, targets: Mapping[str, float]) -> Column:
    return F.when(value.isin(*targets), value).otherwise(OTHER)


def _fit(sources: DataFrame, languages: Mapping[str, float], topics: Mapping[str, float]) -> tuple[dict, dict]:
    """Factors by language and by topic. Sources are fitted where they stand; only sums by language and topic come back."""
    by_language, by_topic = dict.fromkeys([*languages, OTHER], 1.0), dict.fromkeys([*topics, OTHER], 1.0)
    for _ in range(TURNS):
        weighed = with_source_factor(sources, by_language, by_topic)
        sums = weighed.groupBy("language", "topic").agg(F.sum("weight").alias("weight")).collect()
        table = {(x.language, x.topic): x.weight for x in sums}
        off = 0.0
        for factors, targets, place in ((by_language, languages, 0), (by_topic, topics, 1)):
            found = dict.fromkeys(factors, 0.0)
            for pair, weight in table.items():
                found[pair[place]] += weight
            reachable = sum(targets.get(x, 0.0) for x, weight in found.items() if weight > 0) or 1.0
            change = {x: targets.get(x, 0.0) / reachable / weight if weight > 0 else 1.0 for x, weight in found.items()}
            off = max([off, *(abs(targets.get(x, 0.0) / reachable - weight) for x, weight in found.items() if weight > 0)])
            for x in factors:
                factors[x] *= change[x]
            table = {pair: weight * change[pair[place]] for pair, weight in table.items()}
        if off < TOLERANCE:
            break
    return by_language, by_topic


def with_source_factor(sources: DataFrame, by_language: Mapping[str, float], by_topic: Mapping[str, float]) -> DataFrame:
    """One row per source, language and topic: the factor per token and the weight, with every source at its target."""
    cells = sources.select("source", "target", F.explode("cells").alias("cell"), "cells")
    factor = lambda cell: _of(by_language, cell["language"]) * _of(by_topic, cell["topic"])
    total = F.aggregate("cells", F.lit(0.0), lambda sum_, cell: sum_ + cell["tokens"] * factor(cell))
    per_token = F.when(total > 0, F.col("target") * factor(F.col("cell")) / total).otherwise(0.0)
    return cells.select("source", "cell.language", "cell.topic", "cell.tokens", per_token.alias("per_token")).withColumn("weight", F.col("tokens") * F.col("per_token"))


def _of(values: Mapping[str, float], key: Column) -> Column:
    found = F.lit(0.0)
    for name, value in values.items():
        found = F.when(key == name, F.lit(float(value))).otherwise(found)
    return found


def _scale(cells: DataFrame, share: float) -> float:
    """The factor that turns weights into probabilities, so that the sample is expected to hold `share` of all tokens."""
    top = cells.where("per_token > 0").agg(F.min("per_token"), F.max("per_token"), F.sum("tokens")).first()
    if top[0] is None:
        return 0.0
    low, high = share / top[1], 1 / top[0]
    for _ in range(3):
        step = (high / low) ** (1 / (_GRID - 1))
        tries = [low * step**i for i in range(_GRID)]
        drawn = cells.agg(*(F.sum(F.col("tokens") * F.least(F.lit(1.0), F.col("per_token") * x)) for x in tries)).first()
        reached = next((i for i, x in enumerate(drawn) if x >= share * top[2]), _GRID - 1)
        low, high = tries[max(reached - 1, 0)], tries[reached]
        if low == high:
            break
    return high


def mix_documents(
    docs: DataFrame,
    languages: Mapping[str, float] = LANGUAGES,
    topics: Mapping[str, float] = TOPICS,
    topic: Column | None = None,
    source_power: float = SOURCE_POWER,
    share: float = SHARE,
    seed: int = 0,
) -> DataFrame:
    """A sample of `docs` whose tokens have the target shares, with the probability of each row in `drawn_with`.

    Needs doc_id, text, source and lang. Languages and topics take their shares from the mappings, where values not
    listed share the entry `other`; sources take their share of tokens to `source_power`. `topic` is a text column, by
    default the form of the text. The sample is expected to hold `share` of all tokens. Rows that would need a probability
    over 1 are all taken, once each; only then do shares fall short of their targets.

    The draw depends on the seed, the id and the text, so a job run again takes the same rows, and rows repeated whole
    are taken or left together. NULL sources are a source of their own. Empty and NULL texts hold no tokens and are
    drawn like others of their kind. A column named `drawn_with` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.drop("drawn_with")
    rows = rows.select(
        F.struct(*(F.col(f"`{x}`") for x in rows.columns)).alias("row"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source"),
        _listed(F.col("lang"), languages).alias("language"),
        _listed(topic if topic is not None else text_topic(text), topics).alias("topic"),
        F.greatest(word_count(text), F.lit(1)).alias("tokens"),
        ((F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text), 11)) / float(1 << 53)).alias("draw"),
    )
    keys = ("source", "language", "topic")
    cells = rows.groupBy(*keys).agg(F.sum("tokens").alias("tokens"))
    by_source = cells.groupBy("source").agg(F.sum("tokens").alias("size"), F.collect_list(F.struct("language", "topic", "tokens")).alias("cells"))
    sources = kept(by_source.withColumn("size", F.pow("size", F.lit(source_power))))
    total = sources.agg(F.sum("size")).first()[0] or 1.0
    sources = sources.withColumn("target", F.col("size") / total)
    fitted = kept(with_source_factor(sources, *_fit(sources, languages, topics)))
    chance = F.least(F.lit(1.0), F.col("per_token") * _scale(fitted, share))
    chances = fitted.select(*keys, chance.alias("drawn_with"))
    return rows.join(chances, list(keys)).where("draw < drawn_with").select("row.*", "drawn_with")
