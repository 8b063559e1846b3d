"""Dropping lines that many documents share (headers, footers, licence lines, menus).

Known lines are kept as sorted runs of (line hash, number of documents, largest document id).
A batch of documents joins the runs first: a line that is already known to be common, and is
held by a later document, adds nothing. What is left becomes a new run. Once a level holds
``FAN_IN`` runs they are merged into one run of the next level, so every row is rewritten only
once a level, and a reader meets few runs however many batches came.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.session import materialize

FAN_IN = 3
BATCHES = 4  # document batches of a whole table; each is a range of ids
SPACE = " \t\n\v\f\r"


def line_key(line: str, min_chars: int) -> bytes | None:
    """128-bit hash of the line without outer white space, A-Z in lower case; None for short lines."""
    import xxhash

    line = line.strip(SPACE)
    return xxhash.xxh3_128_digest(line.encode("utf-8", "replace").lower()) if len(line) >= min_chars else None


def line_keys(text: str, min_chars: int) -> Column:
    """The distinct keys of a text's lines."""

    @F.pandas_udf("array<binary>")
    def keys(texts: pd.Series) -> pd.Series:
        return pd.Series([list({line_key(x, min_chars): 0 for x in (t or "").split("\n")}.keys() - {None}) for t in texts], dtype=object)

    return keys(F.col(text))


class LineRuns:
    """Levelled runs of ``key, docs, top``; each run is a Parquet table sorted by key in the shared folder."""

    def __init__(self, min_docs: int):
        self.min_docs = min_docs
        self.levels: list[list[DataFrame]] = []

    def _write(self, runs: DataFrame, level: int) -> None:
        run = materialize(runs.groupBy("key").agg(F.sum("docs").alias("docs"), F.max("top").alias("top")).sortWithinPartitions("key"))
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == FAN_IN:
            full, self.levels[level] = self.levels[level], []
            self._write(reduce(DataFrame.union, full), level + 1)

    def add(self, lines: DataFrame) -> None:
        """Take in ``lines(key, doc_id)`` of documents that were in no earlier batch; a document has each key once."""
        if any(self.levels):
            known = self.common().select(F.col("key").alias("k"), "top")
            lines = lines.join(known, (F.col("key") == F.col("k")) & (F.col("doc_id") < F.col("top")), "left_anti")
        self._write(lines.select("key", F.lit(1).cast("long").alias("docs"), F.col("doc_id").alias("top")), 0)

    def common(self) -> DataFrame:
        """``key, top`` of the lines found in ``min_docs`` documents or more."""
        runs = [run for level in self.levels for run in level]
        merged = reduce(DataFrame.union, runs).groupBy("key").agg(F.sum("docs").alias("docs"), F.max("top").alias("top"))
        return merged.where(F.col("docs") >= self.min_docs).select("key", "top")


def without_lines(text: str, dropped: str, min_chars: int) -> Column:
    """The text less the lines whose keys are in ``dropped``: struct of ``text, n_lines, n_dropped``."""

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def rebuilt(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = []
        for value, gone in zip(texts, keys):
            lines = (value or "").split("\n")
            gone = set(gone) if gone is not None else None
            left = [x for x in lines if line_key(x, min_chars) not in gone] if gone else lines
            rows.append(("\n".join(left), len(lines), len(lines) - len(left)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    return rebuilt(F.col(text), F.col(dropped))


def drop_common_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` without common lines, and with ``n_lines`` (before) and ``n_dropped`` added.

    A line of ``min_chars`` characters or more that ``min_docs`` documents hold stays only in the one with the
    largest ``doc_id``, there with all of its repeats. Null and empty texts are one empty line, and come back as
    empty texts. Rows with a repeated id count as one document; those without an id keep all lines. All columns
    are kept; input columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    found = docs.where("doc_id is not null").select("doc_id", F.explode(line_keys("text", min_chars)).alias("key"))
    lines = materialize(found)
    bounds = lines.agg(F.percentile_approx("doc_id", [i / BATCHES for i in range(1, BATCHES)]).alias("b")).first()["b"] or []
    runs = LineRuns(min_docs)
    for low, high in zip([*reversed(bounds), None], [None, *reversed(bounds)]):  # latest documents first, as they keep their lines
        batch = lines if low is None else lines.where(F.col("doc_id") > low)
        runs.add((batch if high is None else batch.where(F.col("doc_id") <= high)).distinct())
    common = materialize(runs.common())
    dropped = lines.join(common, "key").where(F.col("doc_id") < F.col("top")).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("key").alias("_dropped"))
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_key"), F.col("text").alias("_text"))
    rebuilt = rows.join(dropped, F.col("_key") == F.col("_id"), "left").select("_row", without_lines("_text", "_dropped", min_chars).alias("_new"))
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return rebuilt.select(*(F.col("_new.text" if c == "text" else f"_row.`{c}`").alias(c) for c in columns), "_new.n_lines", "_new.n_dropped")
