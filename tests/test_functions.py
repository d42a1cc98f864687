"""Column helpers on hand-built rows, checked against plain Python."""

from __future__ import annotations


from postflow.functions import (
    char_whitelist,
    code_points,
    full_text,
    normalize_flag,
    quote_escape,
    whitespace_tokens,
)

ODD_TEXTS = [
    "a\tb  c d\u001fe　f\ng",
    "  leading and trailing  ",
    "",
    "   \t\n ",
    "emoji \U0001F642 café ＦＵＬＬ",
    "x y\u0085z y w",
    "it's & &amp; done",
]


def _one_col(spark, values, name="t"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_whitespace_tokens_match_python_split(spark):
    rows = _one_col(spark, ODD_TEXTS).select("t", whitespace_tokens("t").alias("tok")).collect()
    for r in rows:
        assert r["tok"] == r["t"].split(), r["t"]


def test_tokens_survive_a_rejoin(spark):
    rows = _one_col(spark, ODD_TEXTS).select(whitespace_tokens("t").alias("tok")).collect()
    for r in rows:
        assert " ".join(r["tok"]).split() == r["tok"]


def test_code_points_count_each_scalar_once(spark):
    rows = _one_col(spark, ODD_TEXTS).select("t", code_points("t").alias("n")).collect()
    for r in rows:
        assert r["n"] == len(r["t"])


def test_full_text_keeps_one_space_and_no_trim(spark):
    df = spark.createDataFrame([("ab", ""), (" x ", "y ")], "a string, b string")
    assert [r[0] for r in df.select(full_text("a", "b")).collect()] == ["ab ", " x  y "]


def test_quote_escape_doubles_ascii_quotes_only(spark):
    titles = ["it's", "''", "no quotes", "typographic ’ stays"]
    rows = _one_col(spark, titles).select("t", quote_escape("t").alias("q"), code_points("t").alias("n")).collect()
    for r in rows:
        assert r["q"] == r["t"].replace("'", "''")
        assert r["q"].replace("''", "'") == r["t"]
    assert rows[0]["q"] == "it''s" and rows[0]["n"] == 4


def _whitelist_py(s: str) -> str:
    allowed = set(b"abcdefghijk") | set(b"LMNOPQRSTUVWXYZ") | set(b"56789")
    kept = bytes(b for b in s.encode("utf-8")[:100] if b in allowed)
    return kept[:10].decode("ascii")


def test_char_whitelist_matches_byte_rule(spark):
    titles = [
        "abcdefghijklmnop",
        "é" * 49 + "abc",
        "a" + "é" * 50 + "bcd",
        "Z" * 3 + "€" * 40 + "k",
        "0123456789 LMNOZ",
        "",
        "\U0001F642" * 24 + "abcd",
    ]
    rows = _one_col(spark, titles).select("t", char_whitelist("t").alias("k")).collect()
    for r in rows:
        assert r["k"] == _whitelist_py(r["t"]), r["t"]


def test_flag_normalize(spark):
    flags = ["Y", "N", "true", "false", "TRUE", None, "True", "False", "", " Y"]
    rows = _one_col(spark, flags).select(normalize_flag("t").alias("f")).collect()
    assert [r["f"] for r in rows] == ["True", "False", "True", "False", "TRUE", None, "True", "False", "", " Y"]


def test_embedding_vector_round_trip(spark):
    from postflow.functions.vectors import embedding_vector, vector_values

    df = spark.createDataFrame([([1.0, -2.5, 0.0],), (None,), ([],)], "e array<double>")
    back = df.select("e", vector_values(embedding_vector("e")).alias("b")).collect()
    assert all(r.b == r.e for r in back)


def test_tokens_match_python_split_on_random_text(spark):
    import random

    rng = random.Random(2024)
    whitespace = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    # Characters that look like spaces but are not whitespace to str.split().
    lookalikes = ["\u200b", "\u180e", "\u2060", "\ufeff", "\u00ad"]
    letters = list("abcXYZ'é\U0001F642.,!") + lookalikes
    texts = []
    for _ in range(400):
        n = rng.randrange(0, 40)
        texts.append("".join(rng.choice(whitespace if rng.random() < 0.3 else letters) for _ in range(n)))
    rows = _one_col(spark, texts).select("t", whitespace_tokens("t").alias("tok")).collect()
    assert len(whitespace) == 29
    for r in rows:
        assert r["tok"] == r["t"].split(), repr(r["t"])
