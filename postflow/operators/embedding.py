"""Text embedding: the element-wise mean of the word vectors of a text's tokens.

Plan, per batch of documents:

1. bring each key's text to one task, copies merged before the shuffle, so a
   text is tokenized once and its key needs no further shuffle;
2. explode only the document key and the tokens -- never the text itself;
3. join the vocabulary (broadcast after a size check; a large vocabulary
   falls back to a shuffle join, where adaptive execution splits hot tokens);
4. sum the vectors per document with one ``sum`` per dimension -- a plain
   hash aggregate that stays in generated code. The join passes a vector on
   as one array, as copying 50 columns for each token takes longer;
5. divide by the token count (unknown tokens count as zero vectors) or by
   the known-token count (unknown tokens skipped), and join back by key.

No lower-casing and no scaling after the mean. Nothing to average gives null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import whitespace_tokens
from postflow.operators.joins import broadcast_if_small
from postflow.operators.spelling import with_guesses

EMBEDDING_DIM = 50
# About 45 MB at 50 doubles a row; a larger vocabulary joins by shuffle instead.
VOCAB_BROADCAST_ROWS = 100_000


def token_occurrences(docs: DataFrame, keys: list[str], text: Column) -> DataFrame:
    """One row per token occurrence: keys, ``position`` (0-based) and ``token``."""
    return docs.select(*keys, F.posexplode(whitespace_tokens(text)).alias("position", "token"))


def token_vectors(docs: DataFrame, keys: list[str], text: Column, vocab: DataFrame) -> DataFrame:
    """Every token occurrence paired with its vector (null when the token is unknown)."""
    occ = token_occurrences(docs, keys, text)
    v = broadcast_if_small(vocab.select("token", "vector"), VOCAB_BROADCAST_ROWS)
    return occ.join(v, "token", "left").select(*keys, F.col("position").cast("int").alias("position"), "token", "vector")


def pooled_vectors(
    docs: DataFrame,
    keys: list[str],
    text: Column,
    vocab: DataFrame,
    oov: str = "zero",
    dim: int = EMBEDDING_DIM,
    out: str = "embedding",
    count_col: str | None = None,
) -> DataFrame:
    """``keys`` and ``out``: the mean word vector of ``text`` per key.

    Rows sharing a key must share the text; they may repeat.
    ``oov='zero'`` counts unknown tokens in the denominator, ``'skip'``
    leaves them out, and ``'spelling'`` gives them vectors guessed from known
    words that are spelled alike. With ``count_col`` the number of tokens is kept too.
    The result is hash-partitioned by ``keys``.
    """
    if oov not in ("zero", "skip", "spelling"):
        raise ValueError("oov must be 'zero', 'skip' or 'spelling'")
    # explode_outer keeps blank texts as one row with a null token, so every
    # document survives the aggregation with its token count.
    occ = docs.select(*keys, text.alias("_text")).dropDuplicates(keys).select(
        *keys, F.explode_outer(whitespace_tokens(F.col("_text"))).alias("token")
    )
    if oov == "spelling":
        vocab = with_guesses(vocab, occ, dim)
    vec = broadcast_if_small(vocab.select("token", "vector", F.lit(1).alias("_hit")), VOCAB_BROADCAST_ROWS)
    counted = occ.join(vec, "token", "left").groupBy(*keys).agg(
        F.count("token").alias("_n"),
        F.count("_hit").alias("_known"),
        *[F.sum(F.get("vector", F.lit(i))).alias(f"_s{i}") for i in range(dim)],
    )
    denom = F.col("_known") if oov == "skip" else F.col("_n")
    mean = F.when(
        denom > 0, F.array(*[F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) / denom for i in range(dim)])
    )
    cols = [*keys, mean.alias(out)]
    if count_col:
        cols.append(F.col("_n").cast("bigint").alias(count_col))
    return counted.select(*cols)


def embed(
    docs: DataFrame,
    keys: list[str],
    text: Column,
    vocab: DataFrame,
    oov: str = "zero",
    dim: int = EMBEDDING_DIM,
    out: str = "embedding",
    count_col: str | None = None,
) -> DataFrame:
    """``docs`` with an ``out`` column: the mean word vector of ``text`` (see :func:`pooled_vectors`)."""
    pooled = pooled_vectors(docs, keys, text, vocab, oov, dim, out, count_col)
    return docs.join(pooled, keys, "left")
