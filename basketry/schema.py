"""Declared record types of the user table and its companions.

Every field is nullable: files written by other tools may hold NULL anywhere,
and declaring a field non-null would make Spark reject such files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PURCHASE_TYPE = T.StructType(
    [
        T.StructField("item_id", T.IntegerType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("item_price", T.IntegerType()),
    ]
)
PURCHASES_TYPE = T.ArrayType(PURCHASE_TYPE)

USER_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("phonenumber", T.StringType()),
        T.StructField("purchases", PURCHASES_TYPE),
        T.StructField("username", T.StringType()),
    ]
)

# The columns a load row carries for its user; loaded_at and batch_id are
# bookkeeping and never part of the payload.
PAYLOAD_COLUMNS = [f.name for f in USER_HISTORY_SCHEMA.fields]
KEY_COLUMNS = ["country", "id"]

HISTORY_BATCHES_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("loaded_at", T.TimestampType())]
    + list(USER_HISTORY_SCHEMA.fields)
)

BLANK_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("target_column", T.StringType()),
        T.StructField("start_id", T.LongType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

COUNTRY_NAMES_SCHEMA = T.StructType(
    [T.StructField("list_position", T.IntegerType()), T.StructField("country", T.StringType())]
)

COUNTRY_LOOKUPS_SCHEMA = T.StructType(
    [T.StructField("list_id", T.LongType()), T.StructField("country", T.StringType())]
)


class MissingColumnError(ValueError):
    """A declared column or nested field is absent from the input."""


def _missing_fields(actual: T.DataType, declared: T.DataType, path: str) -> list[str]:
    if isinstance(declared, T.StructType):
        if not isinstance(actual, T.StructType):
            return [path] if path else []
        have = {f.name: f.dataType for f in actual.fields}
        missing = []
        for f in declared.fields:
            sub = f"{path}.{f.name}" if path else f.name
            if f.name not in have:
                missing.append(sub)
            else:
                missing.extend(_missing_fields(have[f.name], f.dataType, sub))
        return missing
    if isinstance(declared, T.ArrayType) and isinstance(actual, T.ArrayType):
        return _missing_fields(actual.elementType, declared.elementType, path + "[]")
    return []


def bind_schema(df: DataFrame, schema: T.StructType = USER_HISTORY_SCHEMA) -> DataFrame:
    """Present ``df`` as the declared record type.

    Declared columns are selected in declared order and cast to the declared
    types; undeclared columns are dropped.  A declared column or nested field
    that the input lacks raises :class:`MissingColumnError` naming it, before
    any data is read.  Missing columns are never filled with NULLs, which is
    what ``DataFrame.to`` would do.
    """
    missing = _missing_fields(df.schema, schema, "")
    if missing:
        raise MissingColumnError("missing declared column(s): " + ", ".join(missing))
    have = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        [_conform(F.col(f.name), have[f.name], f.dataType).alias(f.name) for f in schema.fields]
    )


def _conform(col, actual: T.DataType, declared: T.DataType):
    """Reshape ``col`` from ``actual`` to ``declared``, dropping undeclared nested fields."""
    if actual == declared:
        return col
    if isinstance(declared, T.StructType) and isinstance(actual, T.StructType):
        have = {f.name: f.dataType for f in actual.fields}
        rebuilt = F.struct(
            *[_conform(col[f.name], have[f.name], f.dataType).alias(f.name) for f in declared.fields]
        )
        return F.when(col.isNull(), F.lit(None).cast(declared)).otherwise(rebuilt)
    if isinstance(declared, T.ArrayType) and isinstance(actual, T.ArrayType):
        return F.transform(col, lambda x: _conform(x, actual.elementType, declared.elementType))
    return col.cast(declared)
