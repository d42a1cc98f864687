"""Exact and near copies against brute-force versions on small, odd tables."""

import hashlib
import re

import pytest
import xxhash

from postflow.llm.components import components
from postflow.llm.exact_copies import directory, drop_copies, index_texts, mark_copies
from postflow.llm.near_copies import drop_near_copies, links, mark_near_copies, simhash

SCHEMA = "doc_id long, text string, kept string, _digest string"
TEXT = "the quick brown fox jumps over the lazy dog while many other animals look on and wonder about it all day"
ROWS = [
    (5, TEXT, "x", "y"),
    (3, TEXT.replace(" ", " \t\n"), "x", "y"),
    (3, TEXT.replace(" ", " \t\n"), "x", "y"),
    (9, TEXT.upper(), None, None),
    (7, None, "a", "b"),
    (8, "", "a", "b"),
    (None, "", "a", "b"),
    (None, "only without id", "a", "b"),
    (11, " \n", "a", "b"),
    (12, "a b", "a", "b"),
    (13, "a b", "a", "b"),
    (14, "word " * 40_000, "a", "b"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _same(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_copies_match_a_direct_comparison(docs):
    groups = {}
    for doc_id, text, *_ in ROWS:
        groups.setdefault(_same(text), []).append(doc_id)
    expected = sorted(
        (str(i), str(min((x for x in groups[_same(t)] if x is not None), default=None)), len(groups[_same(t)]), hashlib.sha256(_same(t).encode()).hexdigest())
        for i, t, *_ in ROWS
    )
    found = mark_copies(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_dropping_copies_keeps_one_row_per_text_and_all_columns(docs):
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    texts = [_same(r.text) for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({_same(t) for _, t, *_ in ROWS})


def test_directory_halves_full_buckets_only(spark):
    crowded = [(i << 40,) for i in range(100)]  # all at the start of the hash range
    spread = [(-(1 << 63) + i * (1 << 57),) for i in range(60)]
    buckets = directory(spark.createDataFrame(crowded + spread, "text_key long"), bucket_texts=20)
    assert buckets[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(buckets, buckets[1:]))
    assert len({width for _, width in buckets}) > 1


def test_every_text_is_in_one_bucket_of_the_index(spark):
    docs = spark.range(500).selectExpr("id as doc_id", "cast(id % 300 as string) as text")
    rows = index_texts(docs, bucket_texts=10).collect()
    assert len({r.text_sha256 for r in rows}) == len(rows) == 300
    assert len({r.bucket for r in rows}) > 10 and {r.chain for r in rows} == {1}


def test_empty_tables(spark, docs):
    nothing = docs.limit(0)
    assert mark_copies(nothing).count() == drop_copies(nothing).count() == 0
    assert mark_near_copies(nothing).count() == drop_near_copies(nothing).count() == 0


def _simhash(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_direct_computation():
    for _, text, *_ in ROWS[:-1]:
        assert simhash(text or "") % (1 << 64) == _simhash(text)


def test_links_are_all_pairs_within_three_bits(spark):
    base = 0x0123456789ABCDEF
    values = [base, base ^ 1, base ^ 0b111, base ^ (1 << 63) ^ (1 << 40) ^ 1, base ^ 0b1111, base ^ (3 << 31), 0, -1, -2, 1 << 31, 1 << 32]
    signed = [v - (1 << 64) if v >= 1 << 63 else v for v in values]
    found = {tuple(sorted(r)) for r in links(spark.createDataFrame([(v,) for v in signed], "print long")).collect()}
    expected = {tuple(sorted((a, b))) for a in signed for b in signed if a != b and ((a ^ b) % (1 << 64)).bit_count() <= 3}
    assert found == expected


def test_near_copies_take_the_smallest_id_of_their_component(docs):
    found = {(r.doc_id, r.component_id) for r in mark_near_copies(docs).collect()}
    assert {(5, 3), (3, 3), (9, 3), (7, 7), (8, 7), (None, 7), (11, 7), (None, None)} <= found
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({simhash(t or "") for _, t, *_ in ROWS})


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(20, 60)]
    found = dict(components(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect())
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(20, 60)]}
