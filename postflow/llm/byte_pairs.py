"""Byte-pair encoding and decoding of whole documents, long ones in parallel.

A short document is encoded in one go. A long text is cut into equal pieces
that different tasks encode; the pieces' ids are then joined pairwise, level
by level. A cut may fall inside a token, so each join encodes the text around
it anew, in a window that grows until its ids agree with the left piece's at
one end and with the right piece's at the other.

Agreement makes the join exact: ids form the encoding of a text if every two
neighbouring ids do so for their own text, and each such pair lies in one of
the three overlapping encodings.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.tokenizing import WordEncoder, byte_characters, tokenizer_file, word_encoder
from postflow.llm.words import whole_text

#: Longer texts are cut into pieces of at most this many characters.
PIECE_CHARS = 20_000
#: Ids on each side of a join in the first window, and how many must agree at either end.
FIRST_WINDOW, AGREEING = 64, 8
#: Documents whose ids a task holds at once.
_ROWS = 500


class TextCodec:
    """Encodes, joins and decodes with one byte-level tokenizer file."""

    def __init__(self, path: str):
        self.words: WordEncoder = word_encoder(path)
        tokenizer, byte_of = self.words.tokenizer, byte_characters()
        added = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
        named = {i: token for token, i in tokenizer.get_vocab().items()}
        self.bytes_of = [added.get(i) or bytes(byte_of[c] for c in named.get(i, "")) for i in range(max(named) + 1)]
        self.number_of = [str(i) for i in range(len(self.bytes_of))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(ids, dtype="<u4") for ids in self.words.encode(texts)]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", errors="replace")

    def _inside_character(self, token: int) -> bool:
        return self.bytes_of[token][0] & 0xC0 == 0x80

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of two neighbouring pieces' joint text."""
        size = FIRST_WINDOW
        while True:
            i, j = max(0, len(left) - size), min(len(right), size)
            while i > 0 and self._inside_character(left[i]):
                i -= 1
            while j < len(right) and self._inside_character(right[j]):
                j += 1
            window = self.encode([self.decode(np.concatenate([left[i:], right[:j]]))])[0]
            starts_alike = i == 0 or np.array_equal(window[:AGREEING], left[i : i + AGREEING])
            ends_alike = j == len(right) or np.array_equal(window[-AGREEING:], right[max(0, j - AGREEING) : j])
            if starts_alike and ends_alike:
                return np.concatenate([left[:i], window, right[j:]])
            size *= 2

    def join_all(self, pieces: list[np.ndarray]) -> np.ndarray:
        """Join neighbours pairwise until one piece is left."""
        while len(pieces) > 1:
            pairs = [self.join(*pieces[i : i + 2]) for i in range(0, len(pieces) - 1, 2)]
            pieces = pairs + pieces[len(pairs) * 2 :]
        return pieces[0]


@lru_cache(maxsize=2)
def _codec(path: str) -> TextCodec:
    return TextCodec(path)


def _id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    flat = np.concatenate(ids).astype(np.int32) if ids else np.empty(0, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def _numbers(ids: pa.Array) -> list[np.ndarray]:
    return [np.asarray(x.values, dtype="<u4") for x in ids]


def _ids(codec: TextCodec, ids: list[np.ndarray]) -> dict[str, pa.Array]:
    return {"ids": _id_lists(ids)}


def encode(docs: DataFrame, path: str, piece_chars: int = PIECE_CHARS, columns: str = "ids array<int>", derive=_ids) -> DataFrame:
    """``doc_id`` and ``ids`` of every document, as the tokenizer gives them for its whole text.

    A caller that needs only something made from the ids can have that instead:
    ``derive`` gets the codec and the ids of some documents and returns the
    ``columns`` for them, so the ids never leave the worker. No special tokens are added; those written in a text are encoded as such.
    Null and empty texts have no ids. Repeated rows each give a row. Other
    columns are not passed on.
    """
    texts = docs.select("doc_id", whole_text().alias("text"))
    length = F.length("text")
    result = f"doc_id bigint, {columns}"

    def encode_whole(batches):
        return encode_batches(batches, derive)

    def encode_batches(batches, derive=_ids):
        codec = _codec(path)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(start, _ROWS)
                kept = {name: rows[name] for name in rows.schema.names if name != "text"}
                yield pa.RecordBatch.from_pydict(kept | derive(codec, codec.encode(rows["text"].to_pylist())))

    def join_pieces(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("piece")
        place, ids = rows["piece"].to_numpy(), _numbers(rows["ids"])
        copies = int((place == 0).sum())
        codec = _codec(path)
        whole = codec.join_all(ids[::copies])
        return pa.table({"doc_id": rows["doc_id"].slice(0, copies)} | derive(codec, [whole] * copies))

    short = texts.where(length <= piece_chars).mapInArrow(encode_whole, result)
    n_pieces = F.pow(F.lit(2), F.ceil(F.log2(length / piece_chars))).cast("int")
    size = F.ceil(length / F.col("n_pieces")).cast("int")
    pieces = (
        texts.where(length > piece_chars)
        .withColumn("n_pieces", n_pieces)
        .withColumn("text_hash", F.sha2("text", 256))
        .withColumn("size", size)
        .select("doc_id", "text_hash", "text", "size", F.explode(F.sequence(F.lit(0), F.col("n_pieces") - 1)).alias("piece"))
        .select("doc_id", "text_hash", "piece", F.substring("text", F.col("piece") * F.col("size") + 1, F.col("size")).alias("text"))
        .repartition("doc_id", "text_hash", "piece")
        .mapInArrow(encode_batches, "doc_id bigint, text_hash string, piece int, ids array<int>")
    )
    long = pieces.groupBy("doc_id", "text_hash").applyInArrow(join_pieces, result)
    return short.unionByName(long)


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded``, the text that each row's ``ids`` stand for, special tokens included."""

    def decode_batches(batches):
        codec = _codec(path)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(start, _ROWS)
                texts = [codec.decode(ids) for ids in _numbers(rows["ids"])]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names=[*rows.schema.names, "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode_batches, "doc_id bigint, ids array<int>, decoded string")


def _digests(codec: TextCodec, ids: list[np.ndarray]) -> dict[str, pa.Array]:
    """Token count, and SHA-256 of the comma-joined ids and of the text decoded from them."""
    listed = (",".join(map(codec.number_of.__getitem__, x.tolist())) for x in ids)
    return {
        "n_tokens": pa.array(map(len, ids), pa.int64()),
        "ids_sha256": pa.array([sha256(x.encode()).hexdigest() for x in listed], pa.string()),
        "decoded_sha256": pa.array([sha256(codec.decode(x).encode()).hexdigest() for x in ids], pa.string()),
    }


def encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    columns = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return encode(docs, tokenizer_file("byte_bpe_50k.json"), columns=columns, derive=_digests)
