"""Giving misspelt countries their listed name without merging users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spaces, tabs and line breaks at either end.
_EDGES = r"^[ \t\n\r]+|[ \t\n\r]+$"


def _folded(country: Column) -> Column:
    return F.lower(F.regexp_replace(country, _EDGES, ""))


def _with_listed_name(users: DataFrame, country_names: DataFrame) -> DataFrame:
    """Adds ``__listed``: the listed name that a row's country stands for, or the country itself."""
    exact = country_names.select(F.col("country").alias("__exact"))
    by_fold = country_names.groupBy(_folded(F.col("country")).alias("__folded")).agg(
        F.min_by("country", "list_position").alias("__name")
    )
    joined = users.join(exact, users["country"] == exact["__exact"], "left").join(
        by_fold, _folded(users["country"]) == by_fold["__folded"], "left"
    )
    listed = F.coalesce("__exact", "__name", users["country"])
    return joined.select(*[users[c] for c in users.columns], listed.alias("__listed"))


def _collisions(named: DataFrame) -> DataFrame:
    """(listed name, id) pairs that several rows would share; only keys are shuffled."""
    keys = named.groupBy(F.col("__listed").alias("__c"), F.col("id").alias("__i"))
    return keys.agg(F.count(F.lit(1)).alias("__n"), F.max(F.col("country") != F.col("__listed")).alias("__changed")).where(
        "__n > 1 and __changed"
    )


def repair_country_names(users: DataFrame, country_names: DataFrame) -> DataFrame:
    """Every user row with its country repaired, and the country before as ``old_country``.

    A listed name stays.  Any other country becomes the listed name equal to
    it but for case and blanks at its ends (the first in the list, if several
    are); one without such a name stays.  Where rows would then share a key,
    all of them keep the country they have.
    """
    named = _with_listed_name(users, country_names)
    taken = _collisions(named)
    same_key = named["__listed"].eqNullSafe(taken["__c"]) & named["id"].eqNullSafe(taken["__i"])
    joined = named.join(taken, same_key, "left")
    country = F.when(F.col("__n").isNull(), F.col("__listed")).otherwise(named["country"])
    rest = [named[c] for c in users.columns if c != "country"]
    return joined.select(country.alias("country"), *rest, named["country"].alias("old_country"))


def unrepaired_rows(users: DataFrame, country_names: DataFrame) -> DataFrame:
    """Misspelt rows that keep their country because their key would collide, with ``listed_name``."""
    named = _with_listed_name(users, country_names)
    taken = _collisions(named)
    same_key = named["__listed"].eqNullSafe(taken["__c"]) & named["id"].eqNullSafe(taken["__i"])
    return named.where(F.col("country") != F.col("__listed")).join(taken, same_key, "left_semi").withColumnRenamed(
        "__listed", "listed_name"
    )
