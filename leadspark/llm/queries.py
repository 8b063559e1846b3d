"""The training-data operators over a folder of tables, with the parameters they run with in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.llm.common import table, tokenizer_file
from leadspark.llm.hash_search import nearest_by_codes
from leadspark.llm.line_dedup import drop_common_lines
from leadspark.llm.mixing import mix
from leadspark.llm.quality_classifier import fit_classifier, held_out, quality
from leadspark.llm.quality_rules import fit_rules, judge
from leadspark.llm.sentencepiece_codec import encode_documents
from leadspark.llm.simhash import near_duplicates
from leadspark.llm.token_files import tokens_on_file
from leadspark.llm.vector_search import top_products
from leadspark.llm.warc import archive


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: four-word shingles, at most four differing bits."""
    return near_duplicates(table(spark, folder, "documents"), shingle=4, radius=4)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every document by a mix of 1.5 times the corpus, sources weighing 5, 2, 1 in turn, two epochs at most."""
    mixed = mix(table(spark, folder, "documents"), [5, 2, 1], share=1.5, max_epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the base rule and the learned rules keep it."""
    docs = table(spark, folder, "documents")
    judged = judge(docs, fit_rules(docs, table(spark, folder, "labels")))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document when lines of 20 characters or more that 3 documents share stay only in the latest."""
    left = drop_common_lines(table(spark, folder, "documents"), min_chars=20, min_docs=3)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in the corpus' token files, as read back from them; id 1 ends a document."""
    ids = tokens_on_file(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json").decode(), end_id=1)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and whether they decode to its text."""
    coded = encode_documents(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), F.col("exact").alias("decodes_to_text"), "ids")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out from learning."""
    docs = table(spark, folder, "documents")
    scored = docs.select("doc_id", held_out().alias("held_out"), quality("text", fit_classifier(docs, table(spark, folder, "labels"))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of largest inner product for every 20th vector."""
    return top_products(table(spark, folder, "embeddings"), k=20, every=20)


def hashed_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 vectors of largest inner product for every 20th vector, found by binary codes."""
    return nearest_by_codes(table(spark, folder, "embeddings"), k=20, every=20)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record as read back from WARC archives. The table has no capture times; ids stand in as seconds of 2025."""
    captured = F.timestamp_seconds(F.lit(1_735_689_600) + F.pmod("page_id", F.lit(10**9)))
    index = archive(table(spark, folder, "pages").select("page_id", "url", "html", captured.alias("captured")))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "archive", "offset")
