"""From raw documents to piece ids for training: filter, deduplicate, mix and encode a corpus.

Each stage takes (spark, documents, folder of tables) and returns what it leaves of the documents. Stages are
written as Parquet and read again, so that each begins from stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.llm.common import table, tokenizer_file
from leadspark.llm.line_dedup import drop_common_lines
from leadspark.llm.mixing import mixed_documents
from leadspark.llm.quality_rules import fit_rules, good_documents
from leadspark.llm.sentencepiece_codec import encode_documents
from leadspark.llm.simhash import near_duplicates
from leadspark.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that the base rule or the rules learned from ``labels`` reject.

    Null and empty texts have too few words and go. Repeated rows and rows without an id are judged each by itself.
    """
    return good_documents(docs, fit_rules(docs, table(spark, folder, "labels")))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that three documents or more share stay in the latest of them; ``n_chars`` follows the text."""
    left = drop_common_lines(docs)
    return left.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Rows with a null id all stay, as no group can name them. Rows of the same id and text become one (the smallest
    by the other columns); different texts under one id are judged each by itself.
    """
    text_key = F.xxhash64("text").alias("text_key")
    near = near_duplicates(docs, extra=[text_key]).where("doc_id = component_id")
    first = materialize(near.groupBy("doc_id", "text_key").count())
    chosen = lambda which: docs.select("*", text_key).join(first.where(which), ["doc_id", "text_key"], "left_semi")
    repeated = chosen("count > 1").groupBy("doc_id", "text_key").agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    return chosen("count = 1").select(*docs.columns).unionByName(repeated).unionByName(docs.where("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out, so that sources have their weights in 1.5 times the words.

    Null is a source of its own. Repeated rows and rows without an id are drawn each for itself.
    """
    return mixed_documents(docs, [5, 2, 1], share=1.5, max_epochs=2)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, n_pieces, ids``: every document as SentencePiece ids. Each row gives one, whatever its id; null texts have none."""
    ids = encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))
    return ids.select("doc_id", F.size("ids").alias("n_pieces"), "ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near dedup", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
