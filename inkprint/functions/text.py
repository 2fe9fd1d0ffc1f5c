"""Column expressions for paths, decoding, line splitting and tokenizing.

All of them are built-in Spark SQL expressions, so they run inside whole-stage code
generation with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from inkprint.config import DELIMS, LEMMA_TOKEN_PATTERN, LINE_BREAK, WORD_PATTERN


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# ---------------------------------------------------------------- generators
#
# Catalyst infers a `size(array) > 0` filter for every inner explode and pushes it below
# the projection that computes the array, which copies the whole array expression (a
# tokenizer, a decoder) into the filter and evaluates it again. The outer generators get
# no inferred filter, so the jobs use them and drop the empty rows they add themselves.

def explode_rows(df, keep, array, pos: str | None, value: str):
    """`df` with one row per element of `array` (position in `pos`, 0-based, if named);
    rows whose array is empty or null give no row."""
    gen = F.posexplode_outer(array).alias(pos, value) if pos else F.explode_outer(array).alias(value)
    marker = pos or value
    out = df.select(*keep, gen)
    return out.where(F.col(marker).isNotNull()) if pos else out.where(F.col(value).isNotNull())


# ---------------------------------------------------------------- paths

def base_name(path: Column | str) -> Column:
    """The part of a path after its last '/' (plain string search, no regular expression)."""
    return F.substring_index(_c(path), "/", -1)


def folder_name(path: Column | str) -> Column:
    """The folder just before the base name (the split: train or test); null without one."""
    p = _c(path)
    return F.when(F.instr(p, "/") > 0, F.substring_index(F.substring_index(p, "/", -2), "/", 1))


def label_from_name(path: Column | str) -> Column:
    """Author label: the leading digits of the base name when a '_' follows them, else null.

    '14_x' gives 14, '07_x' gives 7; 'x_1', '_x' and names without digits give null.
    """
    name = base_name(path)
    prefix = F.substring_index(name, "_", 1)
    digits = F.when((F.instr(name, "_") > 0) & prefix.rlike("^[0-9]+$"), prefix)
    return digits.try_cast("int")


# ---------------------------------------------------------------- decoding

def byte_count(content: Column | str) -> Column:
    return F.octet_length(_c(content)).cast("bigint")


def is_utf8(content: Column | str) -> Column:
    """True when the bytes are valid UTF-8."""
    return F.is_valid_utf8(_c(content).cast("string"))


def decode_utf8(content: Column | str) -> Column:
    """Bytes as text, with one leading byte-order mark dropped. Call only on valid UTF-8."""
    return F.regexp_replace(_c(content).cast("string"), "^\\ufeff", "")


def normalize_breaks(text: Column | str) -> Column:
    """Every CRLF and every lone CR replaced by LF."""
    return F.regexp_replace(_c(text), "\\r\\n?", "\n")


def split_lines(text: Column | str) -> Column:
    """The lines of a text, without their breaks.

    Breaks are LF, CRLF or a lone CR; a break at the very end starts no further line,
    inner empty lines are kept, and an empty text has no line.
    """
    t = _c(text)
    trimmed = F.regexp_replace(t, "(?:" + LINE_BREAK + ")\\z", "")
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, LINE_BREAK, -1))


# ---------------------------------------------------------------- tokenizing

def lowercase(text: Column | str) -> Column:
    """Unicode lower case; characters without case are unchanged."""
    return F.lower(_c(text))


def regex_tokens(text: Column | str, delims: str = DELIMS) -> Column:
    """Lower-cased text split at the delimiter characters, empty pieces dropped."""
    return F.array_remove(F.split(F.lower(_c(text)), delims, -1), "")


def word_tokens(text: Column | str, pattern: str = WORD_PATTERN, min_chars: int = 2) -> Column:
    """Word tokens of the lower-cased text that have at least `min_chars` characters."""
    found = F.regexp_extract_all(F.lower(_c(text)), F.lit(pattern), 0)
    return F.filter(found, lambda t: F.char_length(t) >= min_chars)


def lemma_tokens(text: Column | str, pattern: str = LEMMA_TOKEN_PATTERN) -> Column:
    """Tokens of the text as written: word tokens, or else any single non-space character."""
    return F.regexp_extract_all(_c(text), F.lit(pattern), 0)


def pad_text(text: Column | str, markers: Sequence[str]) -> Column:
    """The lower-cased text, a space, then every marker once, separated by spaces."""
    return F.concat(F.lower(_c(text)), F.lit(" " + " ".join(markers)))


def inverse_length(tokens: Column | str) -> Column:
    """1 / size(tokens), and 0.0 for an empty list."""
    return F.coalesce(F.try_divide(F.lit(1.0), F.size(_c(tokens)).cast("double")), F.lit(0.0))


def word_counts(tokens: Column | str, words: Sequence[str]) -> Column:
    """array<bigint>: for each word, in order, the number of tokens equal to it.

    The token list appears once, outside any lambda, so the optimizer cannot copy the
    tokenizer into a per-word loop: tokens are first narrowed to the words' hits, and only
    the hits update the counters.
    """
    vocab = F.array(*[F.lit(w) for w in words]) if words else F.array().cast("array<string>")
    hits = F.filter(_c(tokens), lambda t: F.array_contains(vocab, t))
    zeros = F.array_repeat(F.lit(0).cast("bigint"), len(words))
    return F.aggregate(
        hits, zeros,
        lambda acc, t: F.transform(
            acc, lambda c, i: c + F.when(F.element_at(vocab, i + 1) == t, 1).otherwise(0)))
