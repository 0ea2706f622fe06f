"""Text cleaning as built-in Column expressions.

Every cleaner is a chain of ``regexp_replace`` calls followed by a token
extraction and a stop-word filter, so it runs inside the JVM (no Python UDF)
and works on batch and streaming DataFrames alike. The regular expressions
spell their character classes out so that Java and DuckDB agree with each
other and with Python's ``re`` on Unicode input.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from textmod.functions.lexicons import PROTECTED_WORDS, STOP_WORDS

# Characters counted as white space (Python's str.isspace set).
WHITESPACE_CLASS = r"\s\p{Z}\x0B\x1C-\x1F\x85"

TEMPLATE_PATTERN = r"\{\{[^\n]*?\}\}"
TAG_PATTERN = r"<[^>\n]*>"
URL_PATTERN = r"(?:http|www)[^" + WHITESPACE_CLASS + r"]+"
# A run of letters, digits and underscores containing a digit. The look-behind
# anchors matches at run starts, which keeps Java linear on long letter runs.
DIGIT_WORD_PATTERN = r"(?<![\p{L}\p{N}_])[\p{L}\p{N}_]*\p{Nd}[\p{L}\p{N}_]*"

ASCII_TOKEN = "[a-z]+"
TURKISH_TOKEN = "[a-zığüşöç]+"
TRIM_PATTERN = "^[" + WHITESPACE_CLASS + "]+|[" + WHITESPACE_CLASS + "]+$"
SPLIT_PATTERN = "[" + WHITESPACE_CLASS + "]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str, pattern: str = ASCII_TOKEN) -> Column:
    """Array of the maximal runs of ``pattern`` in ``text`` (null text gives [])."""
    return F.coalesce(F.regexp_extract_all(_col(text), F.lit(pattern), 0), F.array().cast("array<string>"))


def drop_words(words: Column, stop: Iterable[str], min_len: int = 1) -> Column:
    """Remove stop words (and words shorter than ``min_len``) keeping order and repeats."""
    stop = tuple(stop)

    def keep(w: Column) -> Column:
        cond = ~w.isin(*stop) if stop else F.lit(True)
        if min_len > 1:
            cond = cond & (F.length(w) >= min_len)
        return cond

    return F.filter(words, keep)


def clean_strict(text: Column | str, stop: Iterable[str] = STOP_WORDS) -> Column:
    """Strict English cleaning: lowercase; delete tags, URLs and words containing a
    digit (deletions fuse neighbours); keep runs of a-z; drop stop words.
    Null or blank text gives ''."""
    t = F.lower(F.coalesce(_col(text), F.lit("")))
    t = F.regexp_replace(t, TAG_PATTERN, "")
    t = F.regexp_replace(t, URL_PATTERN, "")
    t = F.regexp_replace(t, DIGIT_WORD_PATTERN, "")
    return F.array_join(drop_words(tokens(t), stop), " ")


def clean_multilingual(text: Column | str, stop: Iterable[str] = STOP_WORDS) -> Column:
    """Serving-path cleaning that keeps the Turkish letters ı ğ ü ş ö ç.
    'İ' becomes 'i' before lowercasing; digits become spaces."""
    t = F.lower(F.translate(F.coalesce(_col(text), F.lit("")), "İ", "i"))
    t = F.regexp_replace(t, TAG_PATTERN, "")
    t = F.regexp_replace(t, URL_PATTERN, "")
    return F.array_join(drop_words(tokens(t, TURKISH_TOKEN), stop), " ")


def clean_signal_preserving(
    text: Column | str,
    stop: Iterable[str] = STOP_WORDS,
    protected: Iterable[str] = PROTECTED_WORDS,
) -> Column:
    """Training cleaner that keeps pronouns, negations and modals: deletes templates,
    tags and URLs, keeps runs of a-z, drops one-letter words and stop words not protected."""
    keep = set(protected)
    reduced = [w for w in stop if w not in keep]
    t = F.lower(F.coalesce(_col(text), F.lit("")))
    t = F.regexp_replace(t, TEMPLATE_PATTERN, "")
    t = F.regexp_replace(t, TAG_PATTERN, "")
    t = F.regexp_replace(t, URL_PATTERN, "")
    return F.array_join(drop_words(tokens(t), reduced, min_len=2), " ")


CLEANERS = {
    "strict": clean_strict,
    "multilingual": clean_multilingual,
    "signal_preserving": clean_signal_preserving,
}


def trim_space(text: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, CR, LF, NBSP)."""
    return F.regexp_replace(_col(text), TRIM_PATTERN, "")


def split_words(text: Column | str) -> Column:
    """White-space tokens of ``text`` with empty pieces removed (like Python's str.split())."""
    return F.filter(F.split(trim_space(text), SPLIT_PATTERN), lambda w: w != "")


def word_count(cleaned: Column | str) -> Column:
    """Number of tokens of a cleaned text split on single spaces ('' has none)."""
    c = _col(cleaned)
    return F.when(c == "", F.lit(0)).otherwise(F.size(F.split(c, " "))).cast("int")


def preview(text: Column | str, width: int = 200, ellipsis: bool = False) -> Column:
    """First ``width`` characters, with '...' appended when cut and ``ellipsis`` is set."""
    c = _col(text)
    cut = F.substring(c, 1, width)
    if ellipsis:
        cut = F.concat(cut, F.lit("..."))
    return F.when(F.char_length(c) <= width, c).otherwise(cut)


def single_line(text: Column | str) -> Column:
    """Replace every carriage return and line feed by one space each."""
    return F.translate(_col(text), "\r\n", "  ")
