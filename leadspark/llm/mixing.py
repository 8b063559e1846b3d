"""Mixing sources to target weights by capped water-filling.

A budget of words is shared among sources by weight. A source stops at a maximum number of
epochs over its own words; what it can't take goes to the others by weight, until none is
above its cap. A target of 1.6 epochs is then one whole repetition of the source and a
seeded sample of 0.6 of its words, drawn document by document.

The sample follows a random order of the source without sorting it whole: documents fall
into ``SLICES`` slices by a seeded hash, slices are summed first and laid end to end, and
only inside a slice documents are ordered. A source that holds most of the corpus is thus
spread over all of its slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadspark.llm.common import word_count
from leadspark.session import materialize

SLICES = 4096


def cyclic_weights(weights: list[float]) -> Column:
    """Weights given to sources in turn, in code-point order of their names; the null source comes last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(turn, len(weights)) + 1)


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to ``sources(source, source_size, weight)``: its part of ``share`` times all sizes.

    In order of cap over weight the capped sources come first: a source is capped if its cap is at most
    what its weight earns of the budget that the sources before it leave. A budget above all caps gives
    every source its cap. Weights are positive; the window holds one row for each source.
    """
    cap = F.col("source_size") * float(max_epochs)
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_first())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rest = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    heavy = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    filled = sources.withColumns({"cap": cap, "level": rest / heavy})
    level = F.max(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    return (filled.withColumn("level", level)
            .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
            .drop("cap", "level"))


def _drawn(docs: DataFrame, seed: int, id_column: str, text: str, source: str, *keep: Column) -> DataFrame:
    """Every row's size and its place in a random order: texts count as well as ids, so missing ids don't tie."""
    draw = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text))
    return docs.select(F.col(id_column).alias("doc_id"), F.col(source).alias("source"), _place(source), word_count(text).alias("size"), draw.alias("draw"), F.pmod(draw, F.lit(SLICES)).alias("slice"), *keep)


def _place(source: str) -> Column:
    """The source as a key that is never null, so that ordering and joining rows by it takes one shuffle."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("place")


def _plan(sized: DataFrame, weights: list[float], share: float, max_epochs: float) -> DataFrame:
    """Each source's target, and the words ahead of each of its slices."""
    slices = materialize(sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")))
    sources = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = water_fill(sources.withColumn("weight", cyclic_weights(weights)), share, max_epochs)
    ahead = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("ahead", F.coalesce(F.sum("slice_size").over(ahead), F.lit(0)))
    return _same_source(slices, targets).select(_place("source"), "slice", "ahead", "source_size", "target")


def _with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    inside = Window.partitionBy("place", "slice").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    ordered = sized.withColumn("run", F.sum("size").over(inside))
    epochs = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    part = F.col("target") - F.floor(epochs) * F.col("source_size")
    middle = F.col("ahead") + F.col("run") - F.col("size") / 2
    copies = (F.floor(epochs) + F.when(middle < part, 1).otherwise(0)).cast("int")
    return ordered.join(plan, ["place", "slice"]).withColumn("copies", copies)


def mix(docs: DataFrame, weights: list[float], share: float, max_epochs: float, seed: int = 0, id_column: str = "doc_id",
        text: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies, taken``.

    ``size`` is the number of words (null and empty texts: 0), ``taken`` is ``size`` times ``copies``. The words
    taken of a source differ from its target by half a document at most. The same seed gives the same mix,
    whatever the partitioning. Null is a source of its own. Rows with repeated or missing ids are taken each for
    itself; other columns are ignored.
    """
    sized = materialize(_drawn(docs, seed, id_column, text, source))
    return _with_copies(sized, _plan(sized, weights, share, max_epochs)).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def _same_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on the source, null being equal to null."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, left["source"].eqNullSafe(right["_source"])).drop("_source")


def mixed_documents(docs: DataFrame, weights: list[float], share: float, max_epochs: float, seed: int = 0) -> DataFrame:
    """The documents themselves, each row as many times as the mix takes it; all columns are kept."""
    columns = ("doc_id", "text", "source")
    plan = materialize(_plan(_drawn(docs, seed, *columns), weights, share, max_epochs))
    taken = _with_copies(_drawn(docs, seed, *columns, F.struct("*").alias("_row")), plan).where("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")
