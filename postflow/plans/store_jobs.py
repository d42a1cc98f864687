"""Jobs over the post document store: scans, text views, embedding, split and balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.flags import normalize_flag
from postflow.functions.text import full_text as text_of
from postflow.functions.text import whitespace_tokens as tokens_of
from postflow.operators import embedding, sampling
from postflow.sources.stores import write_table
from postflow.sources.tables import read_table
from postflow.workspace import new_run_dir


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "post_store")


def post_store_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole post store, read with its declared schema; copies included."""
    return _store(spark, tables_dir)


def summarize(df: DataFrame) -> DataFrame:
    """Schema and row count: one row per column with its type and non-null count (one pass)."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("_rows").alias("row_count"),
                F.col(f"_c{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(rows))


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema and row count of the loaded post store."""
    return summarize(_store(spark, tables_dir))


def full_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text each stored post is embedded from: title, one space, body."""
    return _store(spark, tables_dir).select("_id", text_of("post_title", "post_text").alias("text"))


def whitespace_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored post's text split into whitespace tokens."""
    return _store(spark, tables_dir).select("_id", tokens_of(text_of("post_title", "post_text")).alias("tokens"))


def flag_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored flag next to its canonical 'True'/'False' spelling."""
    return _store(spark, tables_dir).select("_id", F.col("is_nsfw").alias("raw"), normalize_flag("is_nsfw").alias("is_nsfw"))


def training_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts projected to the columns the models learn from, flag normalised."""
    return _store(spark, tables_dir).select(
        "post_id", "subreddit_name", normalize_flag("is_nsfw").alias("is_nsfw"), "post_length",
        "num_votes", "num_comments", "num_shares", "post_text_embedding",
    )


def token_vector_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence of the stored posts with its word vector (null when unknown)."""
    store = _store(spark, tables_dir)
    vocab = read_table(spark, tables_dir, "word_vectors")
    return embedding.token_vectors(store, ["_id"], text_of("post_title", "post_text"), vocab)


def text_embedding(spark: SparkSession, tables_dir: str, oov: str = "zero") -> DataFrame:
    """Mean word vector of every distinct landed (id, title, body).

    A text is keyed by the 32-byte SHA-256 of the triple, so the exploded
    tokens carry a fixed-size key instead of the text.
    """
    feed = read_table(spark, tables_dir, "submission_feed")
    vocab = read_table(spark, tables_dir, "word_vectors")
    keyed = feed.select("id", "title", "selftext").withColumn(
        "_k", F.unhex(F.sha2(F.to_json(F.array("id", "title", "selftext")), 256))
    )
    # Copies merge before the one shuffle of texts. Both sides of the join read
    # that shuffle, which takes equal columns on both: so the id is pooled along.
    docs = keyed.dropDuplicates(["_k"])
    pooled = embedding.pooled_vectors(docs, ["_k", "id"], text_of("title", "selftext"), vocab, oov=oov).drop("id")
    return docs.join(pooled, "_k").select("id", "title", "selftext", "embedding")


def split_posts(store: DataFrame) -> DataFrame:
    return sampling.with_split(store)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 75/25 split of stored posts by the MD5 rule on post id, persisted once.

    The split is written to the run folder and read back, so every later
    use (fits, reports) sees the same rows without recomputing them.
    """
    store = _store(spark, tables_dir)
    out = new_run_dir(spark, "train_test_split")
    write_table(split_posts(store).select("_id", "post_id", "split"), f"{out}/split")
    return spark.read.parquet(f"{out}/split")


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts per channel and their share, for the training and the test split."""
    return sampling.class_balance(split_posts(_store(spark, tables_dir)))


def class_balance_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the class balance, from mergeable distinct-count sketches (within 5%)."""
    return sampling.class_balance(split_posts(_store(spark, tables_dir)), approximate=True)


# Reference SQL (DuckDB, over the tables registered as views under their
# names) stating what the jobs above return. The tests compare each job
# with its statement.

_TOKEN = (
    r"[^\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)
_SPLIT = "CASE WHEN CAST(concat('0x', substr(md5(concat('1234:', post_id)), 1, 8)) AS BIGINT) < 3221225472 THEN 'train' ELSE 'test' END"
_FLAG = (
    "CASE WHEN is_nsfw IN ('N', 'false') THEN 'False' WHEN is_nsfw IN ('Y', 'true') THEN 'True' ELSE is_nsfw END"
)

POST_STORE_SCAN_SQL = "SELECT * FROM post_store"

FULL_TEXT_SQL = "SELECT _id, post_title || ' ' || post_text AS text FROM post_store"

WHITESPACE_TOKENS_SQL = f"""
SELECT _id, regexp_extract_all(post_title || ' ' || post_text, '{_TOKEN}') AS tokens FROM post_store
"""

FLAG_NORMALIZE_SQL = f"SELECT _id, is_nsfw AS raw, {_FLAG} AS is_nsfw FROM post_store"

TRAINING_PROJECTION_SQL = f"""
SELECT post_id, subreddit_name, {_FLAG} AS is_nsfw, post_length, num_votes, num_comments, num_shares,
       post_text_embedding
FROM post_store
"""

TRAIN_TEST_SPLIT_SQL = f"SELECT _id, post_id, {_SPLIT} AS split FROM post_store"

CLASS_BALANCE_SQL = f"""
WITH s AS (SELECT post_id, subreddit_name, {_SPLIT} AS split FROM post_store),
c AS (SELECT split, subreddit_name, CAST(count(DISTINCT post_id) AS BIGINT) AS post_count FROM s GROUP BY 1, 2)
SELECT split, subreddit_name, post_count,
       round(100.0 * post_count / sum(post_count) OVER (PARTITION BY split), 2) AS percentage
FROM c
"""

TOKEN_VECTOR_LOOKUP_SQL = f"""
WITH t AS (SELECT _id, regexp_extract_all(post_title || ' ' || post_text, '{_TOKEN}') AS toks FROM post_store),
o AS (SELECT _id, unnest(toks) AS token, unnest(range(len(toks))) AS position FROM t)
SELECT o._id, CAST(o.position AS INTEGER) AS position, o.token, w.vector
FROM o LEFT JOIN word_vectors w ON w.token = o.token
"""

TEXT_EMBEDDING_SQL = f"""
WITH d AS (SELECT DISTINCT id, title, selftext FROM submission_feed),
t AS (SELECT id, title, selftext, regexp_extract_all(title || ' ' || selftext, '{_TOKEN}') AS toks FROM d),
o AS (SELECT id, title, selftext, unnest(toks) AS token FROM t),
v AS (SELECT o.id, o.title, o.selftext, unnest(w.vector) AS x, unnest(range(50)) AS i
      FROM o JOIN word_vectors w ON w.token = o.token),
s AS (SELECT id, title, selftext, i, sum(x) AS sx FROM v GROUP BY ALL),
e AS (SELECT id, title, selftext, list(sx ORDER BY i) AS sums FROM s GROUP BY ALL)
SELECT t.id, t.title, t.selftext,
       CASE WHEN len(t.toks) = 0 THEN NULL
            WHEN e.sums IS NULL THEN list_transform(range(50), lambda i: 0.0)
            ELSE list_transform(e.sums, lambda x: x / len(t.toks)) END AS embedding
FROM t LEFT JOIN e ON e.id = t.id AND e.title = t.title AND e.selftext = t.selftext
"""
