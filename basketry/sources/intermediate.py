"""Intermediate results kept in the shared folder, so that a lost executor loses none of them."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from basketry.session import checkpoint_dir


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a temporary one where none is set and all tasks run on this machine."""
    if not checkpoint_dir(spark):
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="basketry-"))
    return checkpoint_dir(spark).rstrip("/")


def kept(df: DataFrame, options: dict[str, object] | None = None) -> DataFrame:
    """Write the rows to the shared folder, with these options of the Parquet writer, and read them from there."""
    path = f"{shared_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
