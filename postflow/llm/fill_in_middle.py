"""Rearrange texts so that a language model learns to fill in a missing middle.

A text is cut at word boundaries into prefix, middle and suffix. A share of
the texts is written out with the middle last, either as prefix, suffix,
middle (``psm``) or as suffix, prefix, middle (``spm``), each piece behind its
marker. The choice and the cuts follow from a hash of the document's id, so
every run gives the same texts.

Texts are cut for a whole Arrow batch at once: all units become one flat
array that knows each unit's text and place in it, is filtered by role and is
joined into pieces again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.words import whole_text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
#: Texts of 100 that are rearranged, and of 100 rearranged ones those with the suffix first.
REARRANGED, SUFFIX_FIRST = 50, 80
#: A unit is a word with the white space before it, or white space at the end of the text, so units meet here.
_MEETING = rb"([^\x20\x09-\x0D])([\x20\x09-\x0D])"
#: Stands between units while texts are cut; this byte never occurs in UTF-8.
_BETWEEN = b"\xff"
_BYTES = pa.large_binary()
#: So many texts are cut at once, which bounds the flat array.
_ROWS = 1000
_RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"


def _join(*pieces) -> pa.Array:
    return pc.binary_join_element_wise(*[pa.scalar(p.encode(), _BYTES) if isinstance(p, str) else p for p in pieces], pa.scalar(b"", _BYTES))


def cut(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Number of units of each text, and the texts' prefixes, middles and suffixes.

    The prefix has ``first % (n + 1)`` units and the middle ends after
    ``second % (n + 1)``, or the other way round if that is less.
    """
    lists = pc.split_pattern(pc.replace_substring_regex(texts, pattern=_MEETING, replacement=rb"\1" + _BETWEEN + rb"\2"), _BETWEEN)
    sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)
    n = np.where(pc.binary_length(texts).to_numpy() > 0, sizes, 0)
    units, text = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    place = np.arange(len(text)) - (np.cumsum(sizes) - sizes)[text]
    cuts = np.sort([first % (n + 1), second % (n + 1)], axis=0)
    role = (place >= cuts[0][text]).astype(np.int8) + (place >= cuts[1][text])
    pieces = []
    for wanted in range(3):
        chosen = role == wanted
        ends = np.cumsum(np.bincount(text[chosen], minlength=len(texts)))
        joined = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), units.filter(pa.array(chosen)))
        pieces.append(pc.binary_join(joined, pa.scalar(b"", _BYTES)))
    return n, pieces


def _rearrange(texts: pa.Array, draws: list[np.ndarray], rearranged: int, suffix_first: int) -> pa.StructArray:
    texts = texts.cast(_BYTES)
    n, (prefix, middle, suffix) = cut(texts, draws[0], draws[1])
    plain = (n == 0) | (draws[2] % 100 >= rearranged)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain |= pc.match_substring(texts, marker.encode()).to_numpy(zero_copy_only=False)
    plain, spm = pa.array(plain), pa.array(draws[3] % 100 < suffix_first)
    moved = pc.if_else(spm, _join(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle), _join(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
    sizes = [pc.if_else(plain, None, pc.utf8_length(piece.cast(pa.large_string())).cast(pa.int64())) for piece in (prefix, middle)]
    form = pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm"))
    output = pc.if_else(plain, texts, moved).cast(pa.large_string()).cast(pa.string())
    return pa.StructArray.from_arrays([pa.array(n), form, *sizes, output], ["n", "form", "prefix_chars", "middle_chars", "output"])


def draws(seed: int, doc_id: Column) -> list[Column]:
    """Four numbers below 2**32 drawn for a document: the first groups of a hash of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def rearrange(docs: DataFrame, seed: int = SEED, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Add ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` to every document.

    Empty and null texts and texts that contain a marker stay ``plain``: their
    output is the text, and the two sizes are null. Repeated rows are treated
    alike, rows without an id as if their id were empty. Input columns with
    the name of an added one are replaced; an empty table gives an empty one.
    """

    @F.arrow_udf(_RESULT)
    def moved(text: pa.Array, a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array) -> pa.Array:
        parts = [
            _rearrange(text.slice(i, _ROWS), [x.slice(i, _ROWS).to_numpy() for x in (a, b, c, d)], rearranged, suffix_first)
            for i in range(0, len(text), _ROWS)
        ]
        return pa.concat_arrays(parts)

    names = [column.split(" ")[0] for column in _RESULT.split(", ")]
    added = docs.withColumn("_moved", moved(whole_text(), *draws(seed, F.col("doc_id"))))
    return added.withColumns({name: F.col(f"_moved.{name}") for name in names}).drop("_moved")


def restore(output: Column, form: Column) -> Column:
    """The original text of a rearranged one.

    No piece contains a marker, so the markers split the output into its pieces.
    """
    pieces = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    ordered = {name: F.concat(*[F.get(pieces, F.lit(i)) for i in places]) for name, places in order.items()}
    return F.when(form == "psm", ordered["psm"]).when(form == "spm", ordered["spm"]).otherwise(output)


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, sizes and digests of the rearranged texts of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    restored = restore(F.col("output"), F.col("form"))
    return rearrange(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )
