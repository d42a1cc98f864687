"""Pack tokenized documents into as few fixed-length sequences as possible.

How pieces combine depends only on how many there are of each length, and a
sequence of ``size`` tokens knows at most ``size`` lengths. Spark counts the
lengths, a plan for those counts is made once, and every piece then finds its
place in the plan by its length and its number among pieces of that length.

The plan first fills sequences exactly: for the longest pieces left it looks
up one, two or three available lengths that add up to the gap, and uses such
a combination as often as the counts allow. Best fit places what remains.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.llm.tokenizing import tokenizer_file, word_encoder
from postflow.llm.words import whole_text
from postflow.workspace import workspace_root

SEQUENCE_TOKENS = 2048
_ROWS = 500


class _Supply:
    """Available pieces per length, with lookups of combinations by their sum."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()
        self.pair_of_sum: dict[int, tuple[int, int] | None] = {}

    def times(self, lengths: tuple[int, ...]) -> int:
        """How often the lengths can be taken together."""
        return min(int(self.left[x]) // lengths.count(x) for x in lengths)

    def _pair(self, total: int, beside: tuple[int, ...]) -> tuple[int, int] | None:
        """Two available lengths that add up to ``total``; a found pair is remembered until it runs out."""
        known = self.pair_of_sum.get(total, ())
        if known is None or (known and self.times((*known, *beside))):
            return known
        small = np.arange(1, total // 2 + 1)
        both = np.minimum(self.left[small], self.left[total - small])
        both[small * 2 == total] //= 2
        if not len(both) or not both.max():
            self.pair_of_sum[total] = None  # supplies only shrink
            return None
        for at in np.argsort(-both, kind="stable")[: len(beside) + 1]:
            pair = (int(small[at]), int(total - small[at]))
            if both[at] and self.times((*pair, *beside)):
                self.pair_of_sum[total] = pair
                return pair
        return None

    def filling(self, length: int, gap: int) -> tuple[int, ...] | None:
        """One, two or three available lengths that fill the gap beside a piece of ``length``."""
        if self.times((length, gap)):
            return (gap,)
        if pair := self._pair(gap, (length,)):
            return pair
        for third in np.flatnonzero(self.left[: gap - 1])[::-1].tolist():
            if self.times((length, third)) and (pair := self._pair(gap - third, (length, third))):
                return (third, *pair)
        return None


def combine(counts: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Contents of the sequences as (lengths, number of such sequences) for ``counts[length]`` pieces."""
    supply, made = _Supply(counts), []
    if counts[size]:
        made.append(((size,), int(counts[size])))
    supply.left[size] = 0
    rest = np.zeros_like(counts)
    for length in range(size - 1, 0, -1):
        while supply.left[length] and (others := supply.filling(length, size - length)):
            lengths = (length, *others)
            times = supply.times(lengths)
            made.append((lengths, times))
            for x in lengths:
                supply.left[x] -= times
        rest[length], supply.left[length] = supply.left[length], 0
    return made + _best_fit(rest, size)


def _best_fit(counts: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest pieces first, each into the open sequence with the smallest sufficient gap."""
    open_: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(size + 1)]
    for length in range(size, 0, -1):
        left = int(counts[length])
        while left:
            gap = next((g for g in range(length, size) if open_[g]), size)
            lengths, sequences = open_[gap].pop() if gap < size else ((), left)
            fit = min(gap // length, left)
            filled = min(sequences, left // fit)
            open_[gap - fit * length].append(((*lengths, *[length] * fit), filled))
            if gap < size and sequences > filled:
                open_[gap].append((lengths, sequences - filled))
            left -= fit * filled
    return [group for groups in open_ for group in groups]


@dataclass(frozen=True)
class Places:
    """Where the pieces of each length go, as runs of consecutive piece numbers."""

    runs: np.ndarray  # length and first piece number of each run, as one sorted number
    first_sequence: np.ndarray
    offset: np.ndarray

    _SHIFT = 48

    @classmethod
    def of(cls, sequences: list[tuple[tuple[int, ...], int]]) -> Places:
        runs, following, first = [], {}, 0
        for lengths, times in sequences:
            offset = 0
            for length in lengths:
                number = following.get(length, 0)
                runs.append(((length << cls._SHIFT) + number, first, offset))
                following[length] = number + times
                offset += length
            first += times
        return cls(*np.array(sorted(runs), dtype=np.int64).reshape(-1, 3).T)

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = (length.astype(np.int64) << self._SHIFT) + number
        at = np.searchsorted(self.runs, wanted, side="right") - 1
        return self.first_sequence[at] + wanted - self.runs[at], self.offset[at]


def cut(docs: DataFrame, path: str, size: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Tokenize whole documents, end each with ``end_id`` and cut those longer than ``size``.

    Gives a row per piece with its document, number, start, length and the
    CRC-32 of its ids. Null and empty texts consist of the end token.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut_batches(batches):
        encoder = word_encoder(path)
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(first, _ROWS)
                found = []
                for doc, ids in zip(rows["doc_id"].to_pylist(), encoder.encode(rows["text"].to_pylist())):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * size)):
                        part = ids[at : at + 4 * size]
                        found.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema)], names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    return texts.mapInArrow(cut_batches, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _numbered(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Number the pieces of each length from 0 as ``number``.

    A frequent length is dealt into about as many groups as each group then
    has rows; pieces are numbered within groups, and groups follow each other.
    """
    groups = F.create_map(*[F.lit(int(x)) for n, c in counts.items() for x in (n, max(1, round(c**0.5)))])
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.element_at(groups, F.col("length").cast("int"))))
    sizes = dealt.groupBy("length", "_group").count()
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")) - 1
    return dealt.withColumn("_within", within).join(firsts, ["length", "_group"]).withColumn("number", F.col("_first") + F.col("_within"))


def pack(docs: DataFrame, path: str, size: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Pieces of all documents with their ``sequence_id`` and ``offset`` in it.

    Sequences have no gaps between pieces. Repeated rows are packed once each.
    An empty table gives no pieces.
    """
    workspace_root(docs.sparkSession)
    pieces = cut(docs, path, size, end_id).checkpoint()
    counts = {int(r["length"]): r["count"] for r in pieces.groupBy("length").count().collect()}
    if not counts:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    supply = np.zeros(size + 1, dtype=np.int64)
    supply[list(counts)] = list(counts.values())
    places = Places.of(combine(supply, size))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = _numbered(pieces, counts).withColumn("_place", place("length", "number"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 2048 tokens."""
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
