"""What the text operators share: the word rule, table reading, and schema helpers."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space (space, tab, line feed, vertical tab, form feed, return).
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder; any path that Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str) -> Column:
    """The text with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str) -> Column:
    """Number of words in a text; null and empty texts have none."""
    return F.regexp_count(text_or_empty(column), F.lit(WORD)).cast("long")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder``, by default the one that TOKENIZER_DIR names; tasks get its content, not its path."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
