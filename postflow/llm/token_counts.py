"""Count tokens without producing them.

New words of many documents are merged together: their bytes lie in one numpy
array, and each round applies every word's own lowest-ranked pair at once. The
number of rounds follows the merges of one word, not the number of words.
What counts in the end is how many symbols are left in each word.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.tokenizing import WordMemory, byte_characters, literal, tokenizer_file
from postflow.llm.words import whole_text

#: How byte-level tokenizers cut text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NEVER = np.iinfo(np.int32).max
_ROWS = 500


class TokenCounter(WordMemory):
    """Token counts by the merges of one byte-level tokenizer file."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, byte_of = spec["model"]["vocab"], byte_characters()
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.symbol_of_byte = np.zeros(256, dtype=np.int64)
        for character, byte in byte_of.items():
            self.symbol_of_byte[byte] = vocab[character]
        self.base = max(vocab.values()) + 1
        pairs = np.array([vocab[a] * self.base + vocab[b] for a, b in merges], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self.rank_of_pair = np.argsort(pairs).astype(np.int32)
        self.pairs = pairs[self.rank_of_pair]
        added = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.pattern = regex.compile(PATTERN)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.rank_of_pair[at], _NEVER)

    def merge_counts(self, pretokens: list[bytes]) -> np.ndarray:
        """Symbols left of each non-empty pretoken when no pair can be merged any more."""
        counts = np.zeros(len(pretokens), dtype=np.int64)
        lengths = np.fromiter(map(len, pretokens), dtype=np.int64, count=len(pretokens))
        symbols = self.symbol_of_byte[np.frombuffer(b"".join(pretokens), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(pretokens)), lengths)
        ranks = np.full(len(symbols), _NEVER, dtype=np.int32)
        if len(symbols) > 1:
            ranks[:-1] = np.where(owner[:-1] == owner[1:], self._ranks(symbols[:-1], symbols[1:]), _NEVER)
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(owner))
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == _NEVER
            if done.any():
                counts[owner[starts[done]]] = sizes[done]
                open_ = np.repeat(~done, sizes)
                symbols, owner, ranks = symbols[open_], owner[open_], ranks[open_]
                sizes, lowest = sizes[~done], lowest[~done]
                if not len(symbols):
                    break
            hits = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # Of overlapping equal pairs (as in "aaa"), every second one from the left counts.
            run_start = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) != 1, np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - run_start) % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            stays = np.ones(len(symbols), dtype=bool)
            stays[hits + 1] = False
            symbols, owner, ranks = symbols[stays], owner[stays], ranks[stays]
            merged_at = hits - np.arange(len(hits))
            changed = np.unique(np.concatenate([merged_at, merged_at[merged_at > 0] - 1]))
            after = np.minimum(changed + 1, len(symbols) - 1)
            joined = (after > changed) & (owner[after] == owner[changed])
            ranks[changed] = np.where(joined, self._ranks(symbols[changed], symbols[after]), _NEVER)
        return counts

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; special tokens written in a text count as one each."""
        return list(map(sum, self.look_up(texts)))

    def _learn(self, keys: list[str]) -> None:
        pretokens, owners, special = [], [], np.zeros(len(keys), dtype=np.int64)
        for k, word in enumerate(map(literal, keys)):
            parts = [word]
            if self.special and self.special.search(word):
                parts = self.special.split(word)
                special[k] = len(parts) - 1
            found = [p.encode() for part in parts for p in self.pattern.findall(part)]
            pretokens += found
            owners += [k] * len(found)
        counts = np.bincount(np.array(owners, dtype=np.int64), self.merge_counts(pretokens), len(keys)) + special
        self.recent.update(zip(keys, counts.astype(np.int64).tolist()))


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_count(text: Column, path: str) -> Column:
    """Number of tokens of a text column; a null text has none."""

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        values = texts.fillna("").tolist()
        return pd.Series([n for i in range(0, len(values), _ROWS) for n in _counter(path).count(values[i : i + _ROWS])], dtype="int64")

    return counted(text)


def count_tokens(docs: DataFrame, path: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    counted = docs.select("doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"), token_count(whole_text(), path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table, against a context of 1024 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
