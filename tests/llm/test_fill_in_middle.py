"""Rearranged texts against a plain version that cuts one text at a time."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st
import numpy as np
import pyarrow as pa

from pyspark.sql import functions as F

from postflow.llm.fill_in_middle import cut, rearrange, rearranged_documents, restore

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [None, "", " ", " \n\t", "word", "two words", "  lead and trail \n", "é 漢字 😀\x0bx\xa0y\x1cz", "has <P> in it", "a<b <S", "x " * 50_000, "one two three four five six"]


def _plain_version(doc_id, text, seed=42):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    units = UNIT.findall(text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="ab é漢\n\t\x0b\x1c\xa0<P>", max_size=30), min_size=1, max_size=5), st.integers(0, 99), st.integers(0, 99))
def test_pieces_join_to_the_text_at_the_drawn_units(texts, one, two):
    n, pieces = cut(pa.array(texts).cast(pa.large_binary()), np.full(len(texts), one), np.full(len(texts), two))
    for i, text in enumerate(texts):
        units = UNIT.findall(text)
        assert n[i] == len(units)
        a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
        wanted = ["".join(units[:a]), "".join(units[a:b]), "".join(units[b:])]
        assert [piece[i].as_py().decode() for piece in pieces] == wanted


def test_every_row_equals_the_plain_version_and_restores(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "old") for i in range(240)] + [(None, TEXTS[-1], "old"), (5, TEXTS[5], "old"), (5, TEXTS[5], "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = rearrange(docs).withColumn("restored", restore(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == _plain_version(r.doc_id, r.text)
        assert r.restored == (r.text or "")


def test_empty_table(spark):
    assert rearrange(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_digests_name_the_output_and_the_original(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    found = rearranged_documents(spark, odd).collect()
    assert len(found) == len(texts)
    for r in found:
        output = _plain_version(r.doc_id, texts[r.doc_id])[4]
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
