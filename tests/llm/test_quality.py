"""Quality measures against brute force, and verdicts against known labels."""

import math
import random
import re
from collections import Counter

import pytest

from postflow.llm.label_model import estimate
from postflow.llm.quality_classifier import _figures, heuristic_votes, score, train, varied_words
from postflow.llm.quality_rules import MEASURES, judge, measure

PROSE = "It was a bright cold day in the town and the clocks of the old hall struck one after another while people walked home."
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    PROSE,
    PROSE,
    f"{PROSE}\n{PROSE}\nLast line.",
    "a b c d e f g h " * 3,
    "a a a a a a a a a a",
    "x\n x\nx\n\n\n",
    "symbols # * $ % & | < > here",
    "é漢😀 word\x0bword\x0cword\xa0word",
    " ".join(f"w{i % 5000}" for i in range(30_000)),
]


def _measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen, repeated = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            repeated.update(range(i, i + 8))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_brute_force(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: tuple(r[m] for m in MEASURES) for r in measure(docs).collect()}
    assert found == {i: _measures(t) for i, t in enumerate(TEXTS)}


def test_judging_keeps_every_row_and_replaces_clashing_columns(spark):
    rows = [(i, t, "old", 1) for i, t in enumerate(TEXTS)] + [(None, PROSE, "old", 1)]
    judged = judge(spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int"))
    found = judged.collect()
    assert len(found) == len(rows) and dict(judged.dtypes)["kept"] == "boolean"
    assert {r.kept for r in found if r.text == PROSE} == {True}
    assert {r.kept for r in found if not (r.text or "").strip()} == {False}


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert judge(nothing).count() == 0
    assert train(nothing) is None and score(nothing, None).count() == 0


def test_estimated_habits_recover_simulated_labellers():
    """Three labellers that are right 90, 80 and 70 % of the time, on 70 % good documents."""
    right, patterns = (0.9, 0.8, 0.7), {}
    for good, share in ((True, 0.7), (False, 0.3)):
        for votes in range(8):
            chance, pattern = share, ""
            for i, accuracy in enumerate(right):
                correct = bool(votes >> i & 1)
                chance *= accuracy if correct else 1 - accuracy
                pattern += "+" if good == correct else "-"
            patterns[pattern] = patterns.get(pattern, 0) + chance * 1e6
    posterior, habits = estimate(list(patterns), list(patterns.values()), rounds=5000)
    for habit, accuracy in zip(habits, right):
        assert habit[1, 2] == pytest.approx(accuracy, abs=0.02) and habit[0, 0] == pytest.approx(accuracy, abs=0.02)
    assert posterior["+++"] > 0.95 and posterior["---"] < 0.1


def test_verdicts_do_not_depend_on_the_size_of_the_sample(spark):
    """Made-up texts: the more words from one list, the likelier one symbol more than a labeller allows."""
    chance, rows = random.Random(3), []
    for i in range(4000):
        share = chance.random()
        symbols = 7 if chance.random() < 1 / (1 + math.exp(12 - 15 * share)) else 6
        words = [f"deal{chance.randrange(900)}" if chance.random() < share else "tale" + "".join(chance.choices("abcdefgh", k=3)) for _ in range(63 - symbols)]
        rows.append((i, " ".join(words + ["#"] * symbols)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    few, every = ({r.doc_id: r.kept for r in score(docs, train(docs, n)).collect()} for n in (1000, 10**6))
    assert 0.5 < sum(every.values()) / len(every) < 0.95
    assert sum(few[i] != every[i] for i in every) < 0.035 * len(every)


def test_long_texts_are_judged_by_variety_like_short_ones(spark):
    """Made-up texts of words as rare as in real ones: new to the end, or one long passage again and again."""
    chance = random.Random(1)
    words = [f"w{int(2 ** chance.uniform(0, 15))}" for _ in range(300_000)]
    texts = [words[:400], words, words[:3000] * 30]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    votes = {r.doc_id: r.votes for r in docs.select("doc_id", _figures("text").alias("f")).select("doc_id", heuristic_votes("f").alias("votes")).collect()}
    assert len(set(words)) < 0.3 * len(words)
    assert votes[0] == votes[1] == "000000+" and "-" in votes[2]
    assert varied_words([b"a", b"b", b"a"]) == 2


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return docs, spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")


def _accuracy(judged, labels):
    rows = judged.select("doc_id", "kept").join(labels.withColumnRenamed("quality", "truth"), "doc_id").collect()
    return sum(r.kept == (r.truth == 1) for r in rows) / len(rows)


def test_classifier_agrees_with_labels_it_never_saw(labelled):
    docs, labels = labelled
    assert _accuracy(score(docs, train(docs, training_rows=4000)), labels) > 0.98


def test_rules_agree_with_labels_on_documents_that_pass_the_base_test(labelled):
    docs, labels = labelled
    assert _accuracy(judge(docs).where("not base_failed"), labels) > 0.98
