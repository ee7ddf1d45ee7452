"""Value domains of the user table and the rules that check them.

These are the shapes the loader produces: ages 18..80, phones
``ddd-ddd-dddd`` with parts 100..999, 100..999 and 1000..9999, usernames of
5..15 letters a-z, 2..15 purchases whose item_id is the 1-based position,
whose name has 6..15 letters a-z and whose price is 10..2000.  NULL values and
empty lists break no rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AGE_RANGE = (18, 80)
LIST_LENGTH_RANGE = (2, 15)
PRICE_RANGE = (10, 2000)

# Anchored Java patterns; \z (not $) so a trailing newline cannot slip through.
PHONE_PATTERN = r"^[1-9][0-9]{2}-[1-9][0-9]{2}-[1-9][0-9]{3}\z"
USERNAME_PATTERN = r"^[a-z]{5,15}\z"
ITEM_NAME_PATTERN = r"^[a-z]{6,15}\z"

RULES = (
    "bad_country",
    "bad_age",
    "bad_phone",
    "bad_username",
    "bad_list_length",
    "bad_item",
)


def _bad_item(item: Column, position: Column) -> Column:
    fields_null = (
        item.isNull()
        | item["item_id"].isNull()
        | item["item_name"].isNull()
        | item["item_price"].isNull()
    )
    lo, hi = PRICE_RANGE
    broken = (
        (item["item_price"] < lo)
        | (item["item_price"] > hi)
        | ~item["item_name"].rlike(ITEM_NAME_PATTERN)
        | (item["item_id"] != position + 1)
    )
    return fields_null | F.coalesce(broken, F.lit(True))


def rule_checks(country_is_valid: Column) -> dict[str, Column]:
    """Boolean column per rule, true when the row breaks it."""
    age_lo, age_hi = AGE_RANGE
    len_lo, len_hi = LIST_LENGTH_RANGE
    n = F.size("purchases")
    return {
        "bad_country": F.col("country").isNotNull() & ~country_is_valid,
        "bad_age": F.col("age").isNotNull() & ((F.col("age") < age_lo) | (F.col("age") > age_hi)),
        "bad_phone": F.col("phonenumber").isNotNull() & ~F.col("phonenumber").rlike(PHONE_PATTERN),
        "bad_username": F.col("username").isNotNull() & ~F.col("username").rlike(USERNAME_PATTERN),
        "bad_list_length": F.col("purchases").isNotNull()
        & (n > 0)
        & ((n < len_lo) | (n > len_hi)),
        "bad_item": F.coalesce(
            F.exists(
                F.transform("purchases", lambda item, i: _bad_item(item, i)), lambda b: b
            ),
            F.lit(False),
        ),
    }


def violated_rules(country_is_valid: Column) -> Column:
    """Array of the names of the rules a row breaks, in rule order."""
    checks = rule_checks(country_is_valid)
    flagged = F.array(*[F.when(checks[r], F.lit(r)) for r in RULES])
    return F.filter(flagged, lambda r: r.isNotNull())
