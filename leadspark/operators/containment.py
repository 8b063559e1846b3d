"""Short names found inside longer texts, by an inverted index on pieces of three characters.

A text that holds a name holds each of its pieces, so a name is looked up by the one piece that the fewest texts have.
What is found is then checked. The work grows with the length of a text, not with its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 3


def pieces(text: str, size: Column) -> Column:
    """All different stretches of ``size`` characters; none of a shorter text."""
    starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1))
    return F.array_distinct(F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.substring(F.col(text), i, size)))


def names_within(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``within, text, name``: each different name found inside each different text of the same ``within``.

    Takes ``texts(within, text)`` and ``names(within, name)``. NULLs and empty names are found nowhere.
    """
    texts = texts.dropna().distinct()
    names = names.dropna().where("name <> ''").distinct()
    held = texts.select("within", "text", F.explode(F.concat(*(pieces("text", F.lit(n)) for n in range(1, PIECE + 1)))).alias("piece"))
    common = held.groupBy("within", "piece").agg(F.count("*").alias("texts"))
    looked_up = names.select("within", "name", F.explode(pieces("name", F.least(F.lit(PIECE), F.length("name")))).alias("piece"))
    rarest = looked_up.join(common, ["within", "piece"]).groupBy("within", "name").agg(F.min(F.struct("texts", "piece")).alias("p")).select("within", "name", "p.piece")
    return rarest.join(held, ["within", "piece"]).where(F.contains("text", "name")).select("within", "text", "name")
