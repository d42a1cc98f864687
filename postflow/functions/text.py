"""Text columns: lengths, the embedded text, tokens, escaping and filtering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters that Python's str.split() treats as whitespace:
# \t \n \v \f \r, the separators U+001C to U+001F, space, U+0085, U+00A0,
# U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
# Written with \x{...} escapes, which both Java and RE2 regular expressions accept.
WHITESPACE_CLASS = (
    r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# A token is a maximal run of non-whitespace characters.
TOKEN_PATTERN = f"[^{WHITESPACE_CLASS}]+"

# Characters kept by the title whitelist filter: a-k, L-Z and 5-9 (ASCII, case-sensitive).
WHITELIST_PATTERN = "[^a-kL-Z5-9]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_points(c: Column | str) -> Column:
    """Length in Unicode code points (an emoji counts once), as bigint."""
    return F.length(_col(c)).cast("bigint")


def full_text(title: Column | str, body: Column | str) -> Column:
    """The text that gets embedded: title, exactly one space, body (no trimming)."""
    return F.concat(_col(title), F.lit(" "), _col(body))


# One or more whitespace characters: the separator the tokenizer splits on.
SEPARATOR_PATTERN = f"[{WHITESPACE_CLASS}]+"


def whitespace_tokens(text: Column | str) -> Column:
    """Split on runs of any Unicode whitespace; case, punctuation and repeats kept.

    Gives an empty array for blank text, null for null text. Splitting on the
    separator class and dropping the empty ends is several times faster in
    the JVM than extracting matches of the negated class, with the same
    tokens.
    """
    return F.array_remove(F.split(_col(text), SEPARATOR_PATTERN), "")


def quote_escape(title: Column | str) -> Column:
    """Double every single quote (U+0027), as the metric store holds titles."""
    return F.replace(_col(title), F.lit("'"), F.lit("''"))


def char_whitelist(text: Column | str, scan_bytes: int = 100, keep: int = 10) -> Column:
    """Of the first ``scan_bytes`` UTF-8 bytes keep only a-k, L-Z and 5-9; return the first ``keep``.

    The kept characters are ASCII, so filtering the decoded byte prefix is the
    same as filtering bytes: a multibyte character cut at the boundary decodes
    to a replacement character, which the filter drops.
    """
    prefix = F.substring(F.encode(_col(text), "UTF-8"), 1, scan_bytes).cast("string")
    return F.substring(F.regexp_replace(prefix, WHITELIST_PATTERN, ""), 1, keep)
