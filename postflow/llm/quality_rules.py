"""Judge documents by quality rules that vote, instead of rules that all must pass.

Each rule looks at one symptom of a bad document (symbols, repeated
passages, repeated lines, odd word lengths, capitals) and votes good, bad or
abstains. The label model estimates from all documents how far each rule can
be trusted, and a document stays if it is probably good.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.label_model import pattern_posteriors, posterior_column, vote
from postflow.llm.words import BLANKS, count_of, whole_text, words

SYMBOLS = "[#*$%&|<>]"
CAPITALS = "[A-Z]"
WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once though ``use`` refers to it for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def passage_hashes(tokens: Column, window: int) -> Column:
    """A hash of every ``window`` words in a row.

    Hashes of short passages are joined into hashes of passages up to twice as
    long, so a passage costs a few steps instead of one for each word.
    """
    hashes, span = F.transform(tokens, lambda word: F.xxhash64(word)), 1
    while span < window:
        step = min(span, window - span)
        hashes = _once(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))
        span += step
    return F.slice(hashes, F.lit(1), F.greatest(F.size(tokens) - (window - 1), F.lit(0)))


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Number of words inside ``window``-word passages found twice or more in the text.

    Passages are compared by 64-bit hash. Sorting the hashes with their places
    puts equal passages side by side; overlapping passages count a word once.
    """

    def has_twin(ordered: Column, x: Column, i: Column) -> Column:
        near = [F.coalesce(F.get(ordered, i + step)["h"] == x["h"], F.lit(False)) for step in (-1, 1)]
        return near[0] | near[1]

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("place"))))
        twins = _once(ordered, lambda o: F.filter(o, lambda x, i: has_twin(o, x, i)))
        places = F.sort_array(F.transform(twins, lambda x: x["place"]))
        reach = _once(
            places,
            lambda p: F.transform(p, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(p, i + 1) - at, F.lit(window)))),
        )
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes))

    return F.when(F.size(tokens) <= window, 0).otherwise(_once(passage_hashes(tokens, window), count)).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Add the five measures, the base test and the rules' votes to every document.

    Null and empty texts have zero words and fail the base test. Input columns
    that carry the name of an added column are replaced.
    """
    text = whole_text()
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != "")
    counted = (
        docs.withColumn("_words", words(text))
        .withColumn("_lines", lines)
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": count_of(SYMBOLS, text),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": repeated_words(F.col("_words")),
                "_n_lines": F.size("_lines"),
                "_n_capitals": count_of(CAPITALS, text),
            }
        )
        .drop("_words", "_lines")
    )
    n, chars = F.col("n_words"), F.col("word_chars")
    failed = (n < 20) | (100 * F.col("n_repeat_words") > 30 * n)
    return (
        counted.withColumn("base_failed", failed)
        .withColumn("votes", F.concat(*_rules(n, chars)))
        .drop("_n_lines", "_n_capitals")
    )


def _rules(n: Column, chars: Column) -> list[Column]:
    symbols, repeats = F.col("n_symbols"), F.col("n_repeat_words")
    twins, lines, capitals = F.col("n_dup_lines"), F.col("_n_lines"), F.col("_n_capitals")
    never = F.lit(False)
    return [
        vote(symbols * 10 > n, never),
        vote(symbols * 50 > chars, never),
        vote(repeats * 5 > n, never),
        vote((twins * 10 > lines * 3) & (twins > 1), never),
        vote((chars < 3 * n) | (chars > 10 * n), never),
        vote(capitals * 2 > chars, never),
        vote(never, (repeats * 5 <= n) & (symbols * 10 <= n) & (capitals * 5 <= chars)),
        vote(never, n >= 50),
    ]


def judge(docs: DataFrame, least_quality: float = 0.5) -> DataFrame:
    """Add measures, ``quality`` (probability of being good) and ``kept`` to every document.

    A document is kept if it passes the base test (20 words or more, at most
    30 % of them in repeated passages) and its quality is ``least_quality`` or
    more. Repeated rows are judged alike; an empty table gives an empty result.
    """
    measured = measure(docs)
    posteriors = pattern_posteriors(measured.select("votes"), "votes")
    quality = posterior_column(posteriors, F.col("votes"))
    return (
        measured.withColumn("quality", quality)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least_quality))
        .drop("votes")
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document in the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return judge(docs).select("doc_id", *MEASURES, "base_failed", "kept", "quality")
