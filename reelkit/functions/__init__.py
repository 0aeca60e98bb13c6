"""Column expressions: id hashing, rating coercion and text preparation.

Everything here builds native Spark expressions, so they run inside
whole-stage code generation (or, for higher-order array functions, inside
the JVM) with no Python worker involved.
"""
from reelkit.functions.text import (
    WHITESPACE_CLASS,
    WORD_PATTERN,
    binary_label,
    clean_content,
    preprocess,
    remove_stop_words,
    split_suffix,
    strip_suffixes,
    strip_token_suffix,
    tokenize,
)

__all__ = [
    "WHITESPACE_CLASS",
    "WORD_PATTERN",
    "binary_label",
    "clean_content",
    "preprocess",
    "remove_stop_words",
    "split_suffix",
    "strip_suffixes",
    "strip_token_suffix",
    "tokenize",
]
