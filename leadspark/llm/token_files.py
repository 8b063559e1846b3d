"""Token-id files: a corpus as one long sequence of ids in order of document id, Huffman-coded in blocks.

A file set has two Parquet tables. ``blocks`` holds, for each block of consecutive documents, the place of its
first id in the sequence, the documents' ids and lengths, the coded ids, and bit offsets at which decoding can
begin. ``code`` holds the code length of each token id, from its count in the whole corpus. Any block can be read
alone. Parquet carries the blocks so that Spark's writer commits them as a whole, on any storage.

Texts are split at ASCII white space, where this family of word tokenizers always ends a token; each word is
tokenized once a worker and remembered, as words repeat far more often than texts.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadspark.llm import huffman
from leadspark.session import checkpoint_dir

BLOCK_IDS = 1 << 20  # a block ends with the document that reaches this
REMEMBERED = 300_000  # words of each of the two generations that a worker remembers
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# How a tokenizer cuts words for which the short way holds: letters and runs of marks are cut apart, all in small letters.
CUT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_tokenizers: dict[int, WordTokenizer] = {}


class Words(dict):
    """Token ids by word, found when first asked for."""

    def __init__(self, find: Callable[[bytes], bytes]):
        self.find = find

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = self.find(word)
        return ids


class WordTokenizer:
    """A tokenizer of the ``tokenizers`` library that remembers words."""

    def __init__(self, config: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(config)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known = Words(self._find)
        self.older: dict[bytes, bytes] = {}
        plain = json.loads(config)
        steps = [s["type"] for s in (plain.get("normalizer") or {}).get("normalizers", [])]
        cuts = [(s.get("pattern") or {}).get("Regex") for s in (plain.get("pre_tokenizer") or {}).get("pretokenizers", [])]
        self.model = self.tokenizer.model if steps == ["NFC", "Replace", "Lowercase"] and cuts == [CUT, None] else None
        self.bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def _find(self, word: bytes) -> bytes:
        """Tokenize a word. Latin letters with marks after them are cut here, as the tokenizer's own cutting is slow."""
        if (ids := self.older.get(word)) is not None:
            return ids
        text = word.decode()
        low = text.lower()
        small = low.rstrip(MARKS)
        if self.model and small.isalpha() and (small.isascii() or max(small) < "\u0250"):  # such letters have one normal form
            if small != low:
                return self.known[small.encode()] + self.known[low[len(small) :].encode()]
            if low != text:
                return self.known[low.encode()]
            tokens = self.model.tokenize(low if low.isascii() else self.bytes.pre_tokenize_str(low)[0][0])
            return b"".join([t.id.to_bytes(self.kind.itemsize, "little") for t in tokens])
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text, as little-endian integers of ``kind``. Words not seen for long are forgotten first."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = Words(self._find), self.known
        return b"".join(map(self.known.__getitem__, (text or "").encode().split()))


def word_tokenizer(config: str) -> WordTokenizer:
    """The worker's own tokenizer of this configuration."""
    key = hash(config)
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(config)
    return _tokenizers[key]


def write_tokens(docs: DataFrame, config: str, end_id: int, path: str) -> None:
    """Write ``docs(doc_id, text)`` as token ids to the new folder ``path``, each document closed by ``end_id``.

    ``config`` is the tokenizer's JSON. Null and empty texts have the end id only; documents with a null id are
    left out; rows of the same id follow each other.
    """
    spark = docs.sparkSession

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(config)
        end = np.array([end_id], tokenizer.kind).tobytes()
        number, names, parts, size = 0, [], [], 0
        for batch in batches:
            for name, ids in zip(batch["doc_id"], map(tokenizer.encode, batch["text"])):
                parts.append(ids + end)
                names.append(name)
                size += len(parts[-1]) // tokenizer.kind.itemsize
                if size >= BLOCK_IDS:
                    yield block(number, names, parts, size)
                    number, names, parts, size = number + 1, [], [], 0
        if names:
            yield block(number, names, parts, size)

    def block(number: int, names: list, parts: list[bytes], size: int) -> pd.DataFrame:
        kind = word_tokenizer(config).kind
        lengths = [len(p) // kind.itemsize for p in parts]
        return pd.DataFrame({"number": [number], "n_ids": [size], "doc_ids": [names], "lengths": [lengths], "ids": [b"".join(parts)]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kind, total = word_tokenizer(config).kind, np.zeros(1, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                seen = np.bincount(np.frombuffer(ids, kind))
                total = np.pad(total, (0, max(0, len(seen) - len(total))))
                total[: len(seen)] += seen
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    ordered = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    plain = ordered.mapInPandas(tokenize, "number long, n_ids long, doc_ids array<long>, lengths array<long>, ids binary")
    staged = f"{checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
    plain.withColumn("part", F.spark_partition_id()).write.option("compression", "zstd").parquet(staged)
    plain = spark.read.parquet(staged)

    counts = plain.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()  # a row for each token id used
    total = np.zeros(max((r["id"] for r in counts), default=0) + 1, np.int64)
    total[[r["id"] for r in counts]] = [r["n"] for r in counts]
    lengths = huffman.code_lengths(total)
    codes = huffman.canonical_codes(lengths)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kind = word_tokenizer(config).kind
        for batch in batches:
            coded = [huffman.encode(np.frombuffer(ids, kind), codes, lengths) for ids in batch["ids"]]
            yield batch.drop(columns="ids").assign(stream=[c[0] for c in coded], checkpoints=[c[1] for c in coded])

    # Parts are ranges of document ids in order, so the places of blocks follow from two small sums.
    parts = plain.groupBy("part").agg(F.sum("n_ids").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("part").alias("_part"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    starts = plain.select("part", "number", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)).alias("offset"))
    starts = starts.join(parts, F.col("part") == F.col("_part")).select(F.col("part").alias("_part"), F.col("number").alias("_number"), (F.col("before") + F.col("offset")).alias("start"))
    packed = plain.select("part", "number", "n_ids", "doc_ids", "lengths", "ids").mapInPandas(
        pack, "part int, number long, n_ids long, doc_ids array<long>, lengths array<long>, stream binary, checkpoints array<long>")
    # A row of starts stands for a million ids, so it is they that travel, not the blocks.
    placed = packed.join(F.broadcast(starts), (F.col("part") == F.col("_part")) & (F.col("number") == F.col("_number")))
    placed.select("start", "n_ids", "doc_ids", "lengths", "checkpoints", "stream").write.option("compression", "none").parquet(f"{path}/blocks")
    code = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(code, "id int, bits int").coalesce(1).write.parquet(f"{path}/code")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document of a file set; ``start`` counts the ids of all documents before it."""
    code = spark.read.parquet(f"{path}/code").collect()  # a row for each token id used
    lengths = np.zeros(max((r["id"] for r in code), default=0) + 1, np.uint8)
    lengths[[r["id"] for r in code]] = [r["bits"] for r in code]

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = huffman.decoding_table(lengths)
        for batch in batches:
            for row in batch.itertuples():
                ids = huffman.decode(row.stream, row.n_ids, row.checkpoints, table)
                ends = np.cumsum(row.lengths)
                starts = ends - row.lengths
                yield pd.DataFrame({"doc_id": row.doc_ids, "start": row.start + starts, "ids": [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends)]})

    return spark.read.parquet(f"{path}/blocks").mapInPandas(unpack, "doc_id long, start long, ids binary")


def tokens_on_file(docs: DataFrame, config: str, end_id: int) -> DataFrame:
    """Write the documents' token ids to a new folder beside the session's checkpoints and read them back from there."""
    path = f"{checkpoint_dir(docs.sparkSession)}/tokens/{uuid.uuid4().hex}"
    write_tokens(docs, config, end_id, path)
    return read_tokens(docs.sparkSession, path)

