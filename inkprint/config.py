"""Defaults shared by the jobs: word lists, delimiters, column names, presets.

Every value here is only a default; the functions that use it take it as a parameter.
"""

from __future__ import annotations

from dataclasses import dataclass

# Names of the lists in a marker-list table.
FREQUENCY_LIST = "frequency"
TERM_REPORT_LIST = "term_report"
PROBE_LIST = "probe"
CUSTOM_LIST = "custom"

# Characters at which regex_tokenize splits a text: space , . ! ? № ( ) * + - / — \ " _ $ CR LF.
# Tab, colon, semicolon, apostrophes, guillemets, ellipsis and en dash stay inside tokens.
DELIMS = '[ ,.!?№()*+\\-/—\\\\"_$\\r\\n]'

# Word tokens: ellipsis, or an optional #/№ prefix, then numbers with inner separators or
# letters/digits, joined by apostrophes or dashes, with an optional trailing percent sign.
WORD_PATTERN = (
    r"\.{3}|[#№]?(?:\d+(?:[.,]\d+)+|[\p{L}\p{N}]+)"
    r"(?:['’ʼ—–-](?:\d+(?:[.,]\d+)+|[\p{L}\p{N}]+))*%?"
)

# Lemmatization tokens: a word token as above, or else any single non-space character.
LEMMA_TOKEN_PATTERN = WORD_PATTERN + r"|\S"

# Line breaks of raw files: CRLF, lone LF or lone CR.
LINE_BREAK = "\\r\\n|\\r|\\n"

# Number of hash buckets of hashed_term_counts.
HASH_BUCKETS = 20


@dataclass(frozen=True)
class Preset:
    """Hyper-parameters of a multinomial logistic regression."""

    name: str
    max_iter: int
    reg_param: float
    elastic_net: float | None
    family: str = "multinomial"


# Classifier presets: marker frequencies, padded counts, plain counts, per-author profiles,
# and document embeddings.
FREQUENCY_PRESET = Preset("frequency", 10_000, 0.01, 0.1)
COUNT_PRESET = Preset("count", 1_000, 0.1, 0.01)
UNPADDED_COUNT_PRESET = Preset("unpadded_count", 1_000, 0.1, 0.1)
PROFILE_PRESET = Preset("profile", 10, 0.3, 0.8)
EMBEDDING_PRESET = Preset("embedding", 10, 0.001, None, family="auto")
