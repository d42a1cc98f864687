"""Find near copies of documents by SimHash fingerprints.

A fingerprint has 64 bits, and documents link if at most three bits differ.
Cut into two halves, such a pair differs by at most one bit in one of them.
So each half is indexed as it stands and with one of its zero bits set, which
stands for a wildcard at that bit: of two halves that differ in one bit, the
one with the zero matches the other through that entry. An equality join
finds the candidates, and counting the differing bits decides.

Fingerprints are compared once however many documents share them.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.components import components
from postflow.llm.selection import id_key, keep_chosen
from postflow.llm.words import whole_text
from postflow.workspace import workspace_root

SHINGLE_WORDS, MOST_BITS = 3, 3
_SEED = 42


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text as a signed 64-bit number.

    A bit is set if over half of the shingles' hashes have it. A text with
    fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [*accumulate(len(w) + 1 for w in words)]
    starts = [0, *ends[: max(0, len(words) - shingle_words)]]
    ends = ends[min(shingle_words, len(words)) - 1 :]
    hashes = np.array([xxhash.xxh64_intdigest(joined[i : j - 1], _SEED) for i, j in zip(starts, ends)], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints in ``print`` that differ in at most ``most_bits`` (up to 3) bits."""
    if most_bits > 3:
        raise ValueError("two halves with one wildcard find pairs of up to three differing bits")
    low, high = F.col("print").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("print", 32)
    halves = prints.select("print", F.posexplode(F.array(low, high)).alias("half", "value"))
    bits = F.array(*[F.lit(1 << i).cast("long") for i in range(32)])
    wildcards = F.transform(F.filter(bits, lambda bit: F.col("value").bitwiseAND(bit) == 0), lambda bit: F.col("value").bitwiseOR(bit))
    entries = halves.select(F.col("print").alias("a"), "half", F.explode(F.concat(F.array("value"), wildcards)).alias("value"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    candidates = entries.join(halves.withColumnRenamed("print", "b"), ["half", "value"])
    return candidates.where((F.col("a") != F.col("b")) & (apart <= most_bits)).select("a", "b")


def _grouped(docs: DataFrame, shingle_words: int, most_bits: int) -> tuple[DataFrame, DataFrame]:
    """Fingerprints of all documents, and the ``group`` of each distinct fingerprint."""
    workspace_root(docs.sparkSession)
    text = whole_text()
    keyed = docs.select("doc_id", F.sha2(text, 256).alias("_digest"), fingerprint(text, shingle_words).alias("print")).checkpoint()
    prints = keyed.select("print").distinct()
    found = components(links(prints, most_bits)).withColumnRenamed("node", "print")
    return keyed, prints.join(found, "print", "left").select("print", F.coalesce("component", "print").alias("group"))


def mark_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Every document's ``fingerprint`` and ``component_id``.

    The component id is the smallest id among all documents that links lead
    to; it is null only if none of them has an id. Null texts count as empty,
    and texts without words share the fingerprint zero, which links like any
    other. Repeated rows each give a row. Other columns are not passed on.
    """
    keyed, groups = _grouped(docs, shingle_words, most_bits)
    first = keyed.groupBy("print").agg(F.min("doc_id").alias("first_id")).join(groups, "print")
    ids = first.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = first.join(ids, "group").select("print", "component_id")
    return keyed.join(named, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, with all its columns."""
    keyed, groups = _grouped(docs, shingle_words, most_bits)
    order = F.struct(F.col("doc_id").isNull(), id_key().alias("_id_key"), "_digest")
    first = keyed.groupBy("print").agg(F.min(order).alias("first")).join(groups, "print")
    chosen = first.groupBy("group").agg(F.min("first").alias("first")).select("first._id_key", "first._digest")
    return keep_chosen(docs, F.sha2(whole_text(), 256), chosen)


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints and near-copy groups of the whole ``documents`` table."""
    return mark_near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
