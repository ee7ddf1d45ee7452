"""Reproducible synthetic values, computed by Spark from a seed and a row key.

Every draw is ``xxhash64(seed, key..., tag)`` reduced to the wanted range, so
a value depends only on the seed, the row's key and what is being drawn (the
tag).  It does not depend on partitioning, task order or re-runs, which a
per-partition random generator would: a lost task recomputes exactly the
same rows.  Different tags give independent draws; different seeds give
different tables.  Everything is a built-in expression, evaluated in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.schema import PURCHASE_TYPE

LETTERS = "abcdefghijklmnopqrstuvwxyz"

# Domains of the generated user table (inclusive bounds).
AGE_BOUNDS = (18, 80)
PHONE_PART_BOUNDS = ((100, 999), (100, 999), (1000, 9999))
PURCHASE_COUNT_BOUNDS = (2, 15)
ITEM_NAME_LENGTH_BOUNDS = (6, 15)
ITEM_PRICE_BOUNDS = (10, 2000)
USERNAME_LENGTH_BOUNDS = (5, 15)


def draw(seed: int, key: Sequence[Column], tag: str, *extra: Column) -> Column:
    """A uniform 64-bit draw for this seed, row key and tag."""
    return F.xxhash64(F.lit(seed), *key, F.lit(tag), *extra)


def uniform_int(seed: int, key: Sequence[Column], tag: str, lo: int, hi: int, *extra: Column) -> Column:
    """A uniform integer in ``lo..hi`` inclusive."""
    if lo > hi:
        raise ValueError(f"empty range {lo}..{hi}")
    span = hi - lo + 1
    return (F.lit(lo) + F.pmod(draw(seed, key, tag, *extra), F.lit(span))).cast("int")


# One draw, reduced modulo 26**11, holds 11 independent uniform letters: its
# base-26 digits.  26**11 is tiny next to 2**64, so the reduction is uniform
# to within one part in several thousand.
LETTERS_PER_DRAW = 11
_BASE26_DIGITS = "0123456789ABCDEFGHIJKLMNOP"


def _letter_block(h: Column) -> Column:
    digits = F.conv(F.pmod(h, F.lit(26**LETTERS_PER_DRAW)).cast("string"), 10, 26)
    return F.translate(F.lpad(digits, LETTERS_PER_DRAW, "0"), _BASE26_DIGITS, LETTERS)


def random_letters(
    seed: int, key: Sequence[Column], tag: str, length: Column, max_length: int, *extra: Column
) -> Column:
    """``length`` (at most ``max_length``) letters a-z, each uniform and independent; '' when < 1."""
    blocks = max(1, -(-max_length // LETTERS_PER_DRAW))
    text = F.concat(*[_letter_block(draw(seed, key, f"{tag}:{b}", *extra)) for b in range(blocks)])
    return F.when(length >= 1, text.substr(F.lit(1), length)).otherwise(F.lit(""))


def random_name(seed: int, key: Sequence[Column], tag: str, lo: int, hi: int, *extra: Column) -> Column:
    """A lowercase name whose length is drawn uniformly in ``lo..hi``."""
    n = uniform_int(seed, key, tag + ":len", lo, hi, *extra)
    return random_letters(seed, key, tag + ":char", n, hi, *extra)


def random_phone(seed: int, key: Sequence[Column], tag: str = "phone") -> Column:
    """Three independently drawn numbers joined as ``ddd-ddd-dddd``."""
    parts = [
        uniform_int(seed, key, f"{tag}:{i}", lo, hi).cast("string")
        for i, (lo, hi) in enumerate(PHONE_PART_BOUNDS)
    ]
    return F.concat_ws("-", *parts)


def row_seed(seed: int, key: Sequence[Column], tag: str) -> Column:
    """One 64-bit seed per row; element-wise draws then hash only this and the element index."""
    return draw(seed, key, tag)


def _element_int(base: Column, index: Column, salt: int, lo: int, hi: int) -> Column:
    h = F.xxhash64(base, index, F.lit(salt))
    return (F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))).cast("int")


def _element_letters(base: Column, index: Column, salt: int, length: Column, max_length: int) -> Column:
    blocks = max(1, -(-max_length // LETTERS_PER_DRAW))
    text = F.concat(*[_letter_block(F.xxhash64(base, index, F.lit(salt + b))) for b in range(blocks)])
    return F.when(length >= 1, text.substr(F.lit(1), length)).otherwise(F.lit(""))


def purchases_from_seed(seed_col: Column, lo: int = 2, hi: int = 15) -> Column:
    """A list of k purchases drawn from a per-row seed column, k uniform in ``lo..hi`` ([] if k < 1).

    Element i has item_id i, a name of 6..15 letters and a price of 10..2000.
    Pass a column reference (not an expression), so the seed is computed
    once per row rather than once per element.
    """
    k = _element_int(seed_col, F.lit(0), 0, lo, hi)
    name_lo, name_hi = ITEM_NAME_LENGTH_BOUNDS
    price_lo, price_hi = ITEM_PRICE_BOUNDS
    items = F.transform(
        F.sequence(F.lit(1), F.greatest(k, F.lit(1))),
        lambda i: F.struct(
            i.alias("item_id"),
            _element_letters(
                seed_col, i, 10, _element_int(seed_col, i, 1, name_lo, name_hi), name_hi
            ).alias("item_name"),
            _element_int(seed_col, i, 2, price_lo, price_hi).alias("item_price"),
        ),
    )
    empty = F.array().cast(f"array<{PURCHASE_TYPE.simpleString()}>")
    return F.when(k >= 1, items).otherwise(empty)


def numbered_names(country_names: DataFrame) -> DataFrame:
    """The name list numbered 1..n in list order, with n on every row.

    The list is fixed and short, so numbering it with one global window is
    cheap; the result is joined to data rows by number.
    """
    w = Window.orderBy(F.col("list_position").asc_nulls_last(), F.col("country"))
    return country_names.select(
        F.row_number().over(w).alias("__pick"),
        F.col("country").alias("__name"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("__n"),
    )


def with_random_country(
    df: DataFrame, country_names: DataFrame, seed: int, key: Sequence[str], name: str, tag: str = "country"
) -> DataFrame:
    """Add ``name``: a country drawn uniformly from the name list for each row.

    The draw is a number 1..n from the row's hash; the list size n comes in
    as a scalar subquery and the name by an equi-join on the number, so no
    list is shipped through the driver.
    """
    names = numbered_names(country_names)
    n = names.select(F.max("__n")).scalar()
    keyed = df.withColumn(
        "__pick", (F.lit(1) + F.pmod(draw(seed, [F.col(k) for k in key], tag), n)).cast("int")
    )
    joined = keyed.join(names.select("__pick", "__name"), "__pick", "left")
    return joined.withColumnRenamed("__name", name).drop("__pick")
