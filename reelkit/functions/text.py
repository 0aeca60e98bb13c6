"""Text preparation for labelled mail: labels, cleaning, tokens, stop words, suffixes.

The steps keep the behaviour of a plain Python preprocessor: case is never
changed, stop words are removed before suffixes are stripped, and stripping is
naive (one final lowercase ``s`` is dropped, so 'class' becomes 'clas').
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip()/str.split() see it: Unicode space separators
# (category Z) plus tab, line feed, vertical tab, form feed, carriage return,
# the file/group/record/unit separators U+001C..U+001F and next-line U+0085.
WHITESPACE_CLASS = r"[\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]"

# A word token: a maximal run of Unicode letters, Unicode numbers or underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"

# A white-space separated term: a maximal run of anything else.
TERM_PATTERN = r"[^\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode-aware, unlike ``trim``)."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z", "")


def binary_label(c: Column | str, positive: str = "spam") -> Column:
    """1 when the label text is exactly ``positive`` (case and blanks matter), else 0."""
    return F.when(_col(c) == F.lit(positive), 1).otherwise(0).cast("int")


def clean_content(c: Column | str) -> Column:
    """Remove every double quote, then strip outer white space; null becomes ''."""
    return strip_whitespace(F.translate(F.coalesce(_col(c), F.lit("")), '"', ""))


def tokenize(c: Column | str) -> Column:
    """Word tokens in order, repeats and case kept; empty text gives []."""
    return F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(WORD_PATTERN), 0)


def remove_stop_words(tokens: Column | str, stop_words: Iterable[str]) -> Column:
    """Drop tokens exactly equal to a stop word, keeping order and repeats of the rest.

    The stop list is embedded in the plan as literals, which Spark turns into a
    hash-set lookup, so each token costs one probe whatever the list's length;
    the caller must bound its size (see ``operators.corpus.stop_word_list``).
    """
    words = sorted(set(stop_words))
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def strip_token_suffix(t: Column) -> Column:
    """The token without one final lowercase 's' (only that exact character)."""
    return F.when(t.endswith("s"), F.left(t, F.length(t) - 1)).otherwise(t)


def split_suffix(t: Column | str) -> Column:
    """Struct (has_suffix, stem): whether the token ends in 's', and the token without it."""
    c = _col(t)
    flag = c.endswith("s")
    return F.struct(
        F.coalesce(flag, F.lit(False)).alias("has_suffix"),
        F.when(flag, F.left(c, F.length(c) - 1)).alias("stem"),
    )


def strip_suffixes(c: Column | str) -> Column:
    """Strip one final 's' from every white-space separated term and rejoin with single spaces."""
    terms = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(TERM_PATTERN), 0)
    return F.array_join(F.transform(terms, strip_token_suffix), " ")


def preprocess(c: Column | str, stop_words: Iterable[str]) -> Column:
    """Tokens, stop words removed, one final 's' stripped per token, joined by single spaces."""
    kept = remove_stop_words(tokenize(c), stop_words)
    return F.array_join(F.transform(kept, strip_token_suffix), " ")
