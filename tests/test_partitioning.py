"""Non-model results do not depend on how the input is partitioned."""

from __future__ import annotations

from postflow.functions.text import full_text
from postflow.operators import embedding
from postflow.operators.feed import latest_records
from postflow.operators.sampling import class_balance, with_split


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_ignore_partitioning(spark, sf001):
    store = spark.read.parquet(f"{sf001}/post_store.parquet")
    feed = spark.read.parquet(f"{sf001}/submission_feed.parquet")
    vocab = spark.read.parquet(f"{sf001}/word_vectors.parquet")
    for parts in (1, 7):
        s, f = store.repartition(parts), feed.repartition(parts)
        if parts == 1:
            base_balance = _rows(class_balance(with_split(s)))
            base_latest = _rows(latest_records(f, with_count=True))
            base_emb = {r._id: r.e for r in embedding.embed(s, ["_id"], full_text("post_title", "post_text"), vocab, out="e").select("_id", "e").collect()}
            continue
        assert _rows(class_balance(with_split(s))) == base_balance
        assert _rows(latest_records(f, with_count=True)) == base_latest
        emb = embedding.embed(s, ["_id"], full_text("post_title", "post_text"), vocab, out="e").select("_id", "e").collect()
        for r in emb:
            a, b = r.e, base_emb[r._id]
            assert (a is None) == (b is None)
            if a is not None:
                assert max(abs(x - y) for x, y in zip(a, b)) < 1e-12
