"""SentencePiece encoding and decoding, with giant documents encoded in chunks by a max-plus scan.

A text's pieces are the one path through its characters in which every run of pieces is what the
model makes of that run alone. So a chunk can be judged by itself once the pieces across its two
borders are fixed. For each border the candidates are few: the pieces of the vocabulary that cover
the character there. A chunk yields a matrix over the candidates of both borders: 0 if the model
encodes the text between them so that it begins and ends with them, else minus infinity. Max-plus
products of these matrices are associative; their scan finds the path, and each chunk is then
encoded on its own between the chosen pieces. Where white space begins at a border, no piece can
cross it, and there is only one candidate.

This holds for models of the BPE kind whose pieces never have white space after another character.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from leadspark.session import materialize

CHUNK = 1 << 16  # characters; longer texts are split
TOGETHER = 256  # documents whose ids a worker holds at once
SPACES = " ▁"
NEVER = -np.inf
_codecs: dict[int, Codec] = {}


class Codec:
    """A SentencePiece model in one worker."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.longest = max(map(len, pieces))
        if any(b == "▁" != a for p in pieces for a, b in zip(p, p[1:])):
            raise ValueError("the model has pieces with white space after another character")
        self.feed = self.model.encode("\n")  # a line feed joins no piece: what follows it is encoded as if inside a word

    def encode(self, text: str, inside: bool = False) -> list[int]:
        """Piece ids; ``inside``: of a text that goes on from the characters before it."""
        return self.model.encode("\n" + text)[len(self.feed) :] if inside else self.model.encode(text)

    def decode(self, ids: list[int], inside: bool = False) -> str:
        """The text of piece ids; ``inside``: of ids that go on from those before them, so that leading white space stays."""
        if inside:
            return self.model.decode(self.feed + ids)[1:]
        return self.model.decode(ids) if ids else ""

    def crossing(self, text: str, at: int) -> list[tuple[int, int]]:
        """Spans of the pieces that may cover the character at a border; white space that begins there has only itself."""
        if text[at] == " " and text[at - 1] not in SPACES:
            return [(at, at)]
        spans = [(a, b) for a in range(max(0, at - self.longest + 1), at + 1) for b in range(at + 1, min(len(text), a + self.longest) + 1)]
        one = lambda a, b: b == a + 1 or self.model.piece_to_id(text[a:b].replace(" ", "▁")) != self.model.unk_id()
        return [s for s in spans if one(*s)]


def codec(model: bytes) -> Codec:
    """The worker's own codec of this model."""
    key = hash(model)
    if key not in _codecs:
        _codecs[key] = Codec(model)
    return _codecs[key]


def borders(text: str, size: int) -> list[int]:
    """Chunk borders, each where white space begins if the last half of a chunk has such a place.

    The last chunk has two characters or more: the model gives no piece for a single space encoded alone.
    """
    cuts = [0]
    while len(text) - cuts[-1] > size:
        end = at = min(cuts[-1] + size, len(text) - 2)
        while at > end - size // 2 and not (text[at] == " " and text[at - 1] not in SPACES):
            at -= 1
        cuts.append(at if at > end - size // 2 else end)
    return [*cuts, len(text)]


def chunks(text: str, size: int, coder: Codec) -> list[dict]:
    """The text's chunks, each with the characters that its border pieces need and their spans in it."""
    cuts = borders(text, size)
    spans = [[(0, 0)], *(coder.crossing(text, at) for at in cuts[1:-1]), [(len(text), len(text))]]
    rows = []
    for k, (left, right) in enumerate(zip(spans, spans[1:])):
        low, high = min(a for a, _ in left), max(b for _, b in right)
        move = lambda side, low=low: [x - low for span in side for x in span]
        rows.append({"chunk": k, "text": text[low:high], "left": move(left), "right": move(right)})
    return rows


def between(text: str, left: tuple[int, int], right: tuple[int, int], first: bool, coder: Codec) -> list[int] | None:
    """Ids from a left border piece to before the right one; None if the model doesn't encode this text so."""
    start, end = left[0], right[1]
    clean = left[0] == left[1]  # the text's beginning, or white space, for which the model puts a mark itself
    ids = coder.encode(text[start + (clean and not first) : end], inside=not clean)
    head = [] if clean else coder.encode(text[left[0] : left[1]], inside=True)
    tail = [] if right[0] == right[1] else coder.encode(text[right[0] : right[1]], inside=True)
    if ids[: len(head)] != head or ids[len(ids) - len(tail) :] != tail:
        return None
    return ids[: len(ids) - len(tail)]


def pairs(flat) -> list[tuple[int, int]]:
    flat = [int(x) for x in flat]
    return list(zip(flat[::2], flat[1::2]))


def transfer(text: str, left: list, right: list, first: bool, coder: Codec) -> np.ndarray:
    """The chunk's max-plus matrix: 0 from the left pieces to the right ones that can follow, else minus infinity."""
    if len(left) == len(right) == 1:
        return np.zeros((1, 1))
    return np.array([[NEVER if between(text, a, b, first, coder) is None else 0.0 for b in right] for a in left])


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus product."""
    return (a[:, :, None] + b[None]).max(axis=1)


def path(matrices: list[np.ndarray]) -> list[int]:
    """The candidate taken at each border, the last one included: the best path through all matrices."""
    scan = list(accumulate(matrices, product))
    taken = [int(scan[-1][0].argmax())]
    if scan[-1][0, taken[0]] == NEVER:
        raise ValueError("no path through the chunks")
    for before, matrix in zip(reversed(scan[:-1]), reversed(matrices[1:])):
        taken.append(int((before[0] + matrix[:, taken[-1]]).argmax()))
    return taken[::-1]


def encode_documents(docs: DataFrame, model: bytes, size: int = CHUNK) -> DataFrame:
    """``doc_id, ids, exact`` for every row: the piece ids of its whole text, and whether they decode to that text.

    Null and empty texts have no ids; repeated rows stay. Only texts that hold the model's own mark for white space
    aren't exact.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(model)
        for batch in batches:
            for part in (batch.slice(at, TOGETHER) for at in range(0, batch.num_rows, TOGETHER)):
                ids, exact = [], []
                for text in part.column("text").to_pylist():
                    found = coder.encode(text or "")
                    ids.append(np.array(found, np.int32))
                    exact.append(coder.decode(found) == (text or ""))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(exact, pa.bool_())], ["doc_id", "ids", "exact"])

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                yield pd.DataFrame(chunks(text, size, codec(model))).assign(row=row)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [transfer(r.text, pairs(r.left), pairs(r.right), r.chunk == 0, codec(model)) for r in batch.itertuples()]
            yield batch[["row", "chunk"]].assign(width=[m.shape[1] for m in found], matrix=[m.ravel() for m in found])

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk")
        taken = path([m.reshape(-1, w) for m, w in zip(rows["matrix"], rows["width"])])
        return rows[["row", "chunk"]].assign(a=[0, *taken[:-1]], b=taken)

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = codec(model)
        for batch in batches:
            for r in batch.itertuples():
                left, right = pairs(r.left)[r.a], pairs(r.right)[r.b]
                ids = between(r.text, left, right, r.chunk == 0, coder)
                exact = coder.decode(ids, inside=r.chunk > 0) == r.text[left[0] : right[0]]
                yield pd.DataFrame({"row": [r.row], "chunk": [r.chunk], "ids": [np.array(ids, np.int32)], "exact": [exact]})

    long = F.length(F.coalesce("text", F.lit(""))) > size
    coded = StructType([docs.schema["doc_id"], StructField("ids", ArrayType(IntegerType())), StructField("exact", BooleanType())])
    short = docs.where(~long).select("doc_id", "text").mapInArrow(whole, coded)
    giants = materialize(docs.where(long).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"))
    parts = giants.select("row", "text").mapInPandas(split, "row long, chunk int, text string, left array<int>, right array<int>")
    parts = materialize(parts.repartition("row", "chunk"))
    matrices = parts.mapInPandas(judge, "row long, chunk int, width int, matrix array<double>")
    chosen = matrices.groupBy("row").applyInPandas(choose, "row long, chunk int, a int, b int")
    traced = parts.join(chosen, ["row", "chunk"]).mapInPandas(trace, "row long, chunk int, ids array<int>, exact boolean")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("chunk", "ids"))), lambda c: c["ids"])
    joined = traced.groupBy("row").agg(F.flatten(in_order).alias("ids"), F.every("exact").alias("exact"))
    return short.unionByName(giants.select("row", "doc_id").join(joined, "row").select("doc_id", "ids", "exact"))


def decoded(ids: str, model: bytes) -> Column:
    """The text of a column of piece ids; no ids give an empty text."""

    @F.pandas_udf("string")
    def decode(values: pd.Series) -> pd.Series:
        return pd.Series([codec(model).decode(v.tolist()) for v in values], dtype=object)

    return decode(F.col(ids))
