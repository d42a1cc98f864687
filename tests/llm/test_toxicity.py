"""Toxicity scores on made-up words and against labels that were held out."""

import random

import pytest

from postflow.llm.toxicity import dictionaries, is_held_out, score, toxicity_scores, train

SYLLABLES = ["ba", "ko", "ri", "mu", "te", "la", "so", "ne"]


def _made_up(chance, insults, length=60):
    """A made-up text with some made-up insults, which share a stem but vary in their endings."""
    words = ["".join(chance.choices(SYLLABLES, k=chance.randrange(1, 4))) for _ in range(length)]
    for _ in range(insults):
        words[chance.randrange(length)] = "vrixgo" + chance.choice(SYLLABLES)
    return " ".join(words)


@pytest.fixture(scope="module")
def detector(spark):
    chance = random.Random(5)
    rows = [(i, _made_up(chance, 4 * (i % 4 == 0)), int(i % 4 == 0)) for i in range(1200)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return train(known.select("doc_id", "text"), known.select("doc_id", "toxic"))


def test_odd_texts_have_defined_scores(spark, detector):
    chance = random.Random(6)
    long_and_clean, long_and_toxic = _made_up(chance, 0, 60_000), _made_up(chance, 4000, 60_000)
    texts = [None, "", " \n", _made_up(chance, 0), _made_up(chance, 5), _made_up(chance, 5).upper(), long_and_clean, long_and_toxic, "x" * 100_000]
    rows = [(i, text, "old") for i, text in enumerate(texts)] * 2
    found = score(spark.createDataFrame(rows, "doc_id long, text string, score string"), detector).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found) and len({(r.doc_id, r.score) for r in found}) == len(texts)
    assert [r.predicted for r in sorted(found, key=lambda r: r.doc_id)[::2]] == [0, 0, 0, 0, 1, 1, 0, 1, 0]


def test_without_both_labels_or_rows(spark, detector):
    one = spark.createDataFrame([(1, "text", 0), (2, "more", None)], "doc_id long, text string, toxic int")
    docs, elsewhere = one.select("doc_id", "text"), spark.createDataFrame([(8, 0), (9, 1)], "doc_id long, toxic int")
    assert train(docs, one.select("doc_id", "toxic")) is None and train(docs.limit(0), elsewhere) is None and train(docs, elsewhere) is None
    assert {(r.score, r.predicted) for r in score(one, None).collect()} == {(0.0, 0)}
    assert score(one.limit(0), detector).count() == 0


def test_dictionaries_differ_only_in_typical_words(spark):
    rows = [(f"the usual words and{' slur' if i % 2 else ' praise'} number {i}", i % 2) for i in range(60)]
    ordinary, toxic = dictionaries(spark.createDataFrame(rows, "text string, toxic int"))
    assert len(ordinary) == len(toxic) and ordinary.split()[-2:] == [b"praise", b"prais"] and toxic.split()[-1] == b"slur"


def test_held_out_labels_are_predicted(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scored = toxicity_scores(spark, folder)
    rows = scored.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    toxic, clean = ([r for r in rows if r.toxic == label] for label in (1, 0))
    wins = sum((a.score > b.score) + 0.5 * (a.score == b.score) for a in toxic for b in clean)
    assert wins / len(toxic) / len(clean) > 0.93
    assert sum(r.predicted for r in toxic) > 0.75 * len(toxic) and sum(r.predicted for r in clean) < 0.04 * len(clean)
    assert scored.where(is_held_out(scored.doc_id) != scored.held_out).count() == 0
