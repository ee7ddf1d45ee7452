"""Accounts that seem to belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.components import connected_components

PHONE_DIGITS = 10
LIST_ITEMS = 2


def link_duplicate_accounts(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """Accounts linked by phone number or purchase list, each with its group's first member and size.

    An account is a ``(country, id)`` pair of either table and has the phone
    numbers and lists of all its rows.  Numbers are the same when their last
    ten digits are; lists when they hold the same two or more elements in the
    same order.  Links chain.  Every account is linked only to the first one
    with the same number or list, so a number that very many share makes one
    link for each of them, not one for each pair.
    """
    columns = ["country", "id", "phonenumber", "purchases"]
    rows = stored.select(columns).unionByName(batches.select(columns)).dropna(subset=["country", "id"])
    digits = F.regexp_replace("phonenumber", "[^0-9]", "")
    phone = F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))
    # A digest instead of the list keeps the shuffle narrow.
    items = F.sha2(F.to_json("purchases", {"ignoreNullFields": "false"}), 256)
    basket = F.when(F.size("purchases") >= LIST_ITEMS, items)
    marks = rows.select(
        F.struct("id", "country").alias("account"), F.explode(F.array(phone, basket)).alias("mark")
    ).where(F.col("mark").isNotNull())
    first = marks.groupBy("mark").agg(F.min("account").alias("first"))
    links = marks.join(first, "mark").select(F.col("account").alias("a"), F.col("first").alias("b"))
    others = connected_components(links)
    groups = others.groupBy("root").agg((F.count("*") + 1).alias("accounts"))
    members = others.join(groups, "root").unionByName(groups.withColumn("node", F.col("root")))
    return members.select(
        "node.country",
        "node.id",
        F.col("root.country").alias("group_country"),
        F.col("root.id").alias("group_id"),
        "accounts",
    )
