"""Text cleaning and tokenizing as native Spark column expressions.

Everything here stays inside whole-stage code generation except the
legacy escape decoder, which needs Python's string-literal rules.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whitespace: the Unicode White_Space characters plus the separators
# U+001C-U+001F, written as a Java regex class.
WHITESPACE_CLASS = ("\\t-\\r\\x1c-\\x20\\x85\\xa0\\u1680\\u2000-\\u200a"
                    "\\u2028\\u2029\\u202f\\u205f\\u3000")
WHITESPACE_RUN = f"[{WHITESPACE_CLASS}]+"
NON_WHITESPACE_RUN = f"[^{WHITESPACE_CLASS}]+"

# Links: 'www.', 'http://' or 'https://' with the non-whitespace run after it.
LINK_PATTERN = f"(?:www\\.|https?://){NON_WHITESPACE_RUN}"
MENTION_PATTERN = f"@{NON_WHITESPACE_RUN}"
# The 32 ASCII punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
ASCII_PUNCTUATION_CLASS = "[!-/:-@\\[-`{-~]"


def clean_text(text: Column) -> Column:
    """Mask links and mentions and reduce text to lower-case words.

    Steps, in order: links become 'URL'; characters above U+007F are
    deleted; mentions become 'USER'; every 'RT' is deleted; the text is
    lower-cased; each run of characters other than a-z and 1-9 becomes one
    space ('0' separates words); surrounding spaces are trimmed.  The
    placeholders survive as the words 'url' and 'user'.  Null stays null.
    """
    c = F.regexp_replace(text, LINK_PATTERN, "URL")
    c = F.regexp_replace(c, "[^\\x00-\\x7f]", "")
    c = F.regexp_replace(c, MENTION_PATTERN, "USER")
    c = F.regexp_replace(c, "RT", "")
    c = F.lower(c)
    c = F.regexp_replace(c, "[^a-z1-9]+", " ")
    return F.trim(c)


def words(clean: Column) -> Column:
    """Array of the space-separated words of cleaned text (none for '')."""
    return F.filter(F.split(clean, " "), lambda w: w != "")


def whitespace_tokens(text: Column) -> Column:
    """Array of the whitespace-separated pieces of raw text, blanks dropped."""
    return F.filter(F.split(text, WHITESPACE_RUN), lambda w: w != "")


def strip_punctuation(token: Column) -> Column:
    """Delete the 32 ASCII punctuation characters; all else stays."""
    return F.regexp_replace(token, ASCII_PUNCTUATION_CLASS, "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other character alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def mentions_word(text: Column, word: str) -> Column:
    """The word in any letter case, not inside a longer word (no letter,
    digit or underscore directly before or after it).  Null text is false."""
    pattern = "(?iu)(?<![\\p{L}\\p{N}_])\\Q" + word + "\\E(?![\\p{L}\\p{N}_])"
    return F.coalesce(text.rlike(pattern), F.lit(False))


def mentions_music(text: Column) -> Column:
    return mentions_word(text, "music")


def _legacy_cut(value: str) -> str:
    """Decode a text's backslash escapes, then cut two characters before and one behind."""
    raw = value.encode("utf-8")
    try:
        decoded = raw.decode("unicode_escape" if b"\\" in raw else "latin-1")
    except UnicodeDecodeError:
        decoded = value  # a malformed escape leaves the text as it was
    # Escapes name characters by halves, and the cut counts each half.  Only then
    # do halves join; one without its partner is no character.
    return decoded[2:-1].encode("utf-16", "surrogatepass").decode("utf-16", "replace")


@F.pandas_udf(T.StringType())
def legacy_cut(text: pd.Series) -> pd.Series:
    return text.map(lambda v: None if v is None else _legacy_cut(v))


def legacy_clean_text(text: Column) -> Column:
    """The original cleaning: decode escapes as in a Python string literal, cut two
    leading characters and one trailing character ('' when three or fewer), then
    ``clean_text``."""
    return clean_text(legacy_cut(text))
