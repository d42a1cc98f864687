"""Find documents with the same text, whatever their whitespace.

Distinct texts go into an index of hash buckets on shared storage. The
directory of buckets grows like that of an extendible hash table: it doubles,
looking at one more bit of the hash, for as long as a bucket holds too many
texts. A bucket is a range of hashes and belongs to one task, which chains
texts that share a hash. Every document then looks its text up in the index.

Texts are compared byte by byte when copies are first brought together.
Copies within a task are merged before anything is shuffled, so a text that
makes up a large part of the corpus moves only once per task.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.llm.selection import id_key, keep_chosen
from postflow.llm.words import BLANK_RUN, whole_text
from postflow.workspace import new_run_dir

#: Buckets are counted at a resolution this many bits finer than they need.
_FINER_BITS = 2


def normalised(text: Column) -> Column:
    """The text with every run of whitespace as one space."""
    return F.regexp_replace(text, BLANK_RUN, " ")


def _prefix(key: Column, bits: int) -> Column:
    """The first ``bits`` bits of a 64-bit hash."""
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")


def directory(keys: DataFrame, bucket_texts: int | None = None) -> list[tuple[int, int]]:
    """First hash prefix and number of prefixes of each bucket, at a common resolution.

    ``keys`` has one ``text_key`` per distinct text. Buckets are halved until
    each holds at most ``bucket_texts`` or covers a single prefix. By default a
    bucket holds about as many texts as there are buckets, so the directory
    grows with the square root of the corpus.
    """
    total = keys.count()
    bucket_texts = bucket_texts or max(1, math.isqrt(total))
    bits = (total // bucket_texts).bit_length() + _FINER_BITS if total > bucket_texts else 0
    held = dict(keys.groupBy(_prefix(F.col("text_key"), bits).alias("p")).count().collect())
    below = [0, *accumulate(held.get(p, 0) for p in range(1 << bits))]
    buckets, open_ = [], [(0, 1 << bits)]
    while open_:
        first, width = open_.pop()
        if width == 1 or below[first + width] - below[first] <= bucket_texts:
            buckets.append((first, width))
        else:
            open_ += [(first + width // 2, width // 2), (first, width // 2)]
    return buckets


def index_texts(docs: DataFrame, bucket_texts: int | None = None) -> DataFrame:
    """Write and read back the index: one row per distinct normalised text.

    Columns: ``bucket``, ``text_key`` (64-bit hash), ``chain`` (place among
    texts with that hash), ``text_sha256``, ``keep_id`` (smallest id of the
    text, null if no copy has one) and ``group_size``.
    """
    spark = docs.sparkSession
    same = docs.select("doc_id", normalised(whole_text()).alias("same"))
    merged = same.groupBy("same").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    folder = new_run_dir(spark, "exact-copies")
    merged.select(
        F.xxhash64("same").alias("text_key"), F.sha2("same", 256).alias("text_sha256"), "keep_id", "group_size"
    ).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    buckets = directory(texts.select("text_key"), bucket_texts)
    bits = sum(width for _, width in buckets).bit_length() - 1
    prefixes = [(p, b) for b, (first, width) in enumerate(buckets) for p in range(first, first + width)]
    ranges = spark.createDataFrame(prefixes, "prefix long, bucket int")
    chain = F.row_number().over(Window.partitionBy("bucket", "text_key").orderBy("text_sha256"))
    owned = texts.withColumn("prefix", _prefix(F.col("text_key"), bits)).join(ranges, "prefix").drop("prefix")
    owned.repartition("bucket").withColumn("chain", chain).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def mark_copies(docs: DataFrame, bucket_texts: int | None = None) -> DataFrame:
    """Every document's ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the document with the smallest id is kept, of repeated rows
    with that id one. Null texts count as empty. Other columns are not passed on.
    """
    same = docs.select("doc_id", normalised(whole_text()).alias("same"))
    keyed = same.select("doc_id", F.xxhash64("same").alias("text_key"), F.sha2("same", 256).alias("text_sha256"))
    found = keyed.join(index_texts(docs, bucket_texts), ["text_key", "text_sha256"])
    repeat = F.row_number().over(Window.partitionBy("doc_id", "text_sha256").orderBy("text_key"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (repeat == 1)
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that ``mark_copies`` keeps, with all their columns."""
    chosen = index_texts(docs).select(id_key("keep_id").alias("_id_key"), F.col("text_sha256").alias("_digest"))
    return keep_chosen(docs, F.sha2(normalised(whole_text()), 256), chosen)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts over the whole ``documents`` table."""
    return mark_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
