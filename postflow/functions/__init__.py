"""Column helpers. All are built from Spark SQL functions, so they stay in
whole-stage code generation and never call back into Python."""

from postflow.functions.text import (
    TOKEN_PATTERN,
    WHITESPACE_CLASS,
    char_whitelist,
    code_points,
    full_text,
    quote_escape,
    whitespace_tokens,
)
from postflow.functions.flags import normalize_flag

__all__ = [
    "TOKEN_PATTERN",
    "WHITESPACE_CLASS",
    "char_whitelist",
    "code_points",
    "full_text",
    "quote_escape",
    "whitespace_tokens",
    "normalize_flag",
]
