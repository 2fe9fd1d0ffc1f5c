"""Packing of tokenized documents into training sequences by concatenating and cutting.

The token ids of all documents form one long row that is cut into windows of a fixed length.
The place of a document in that row is known without gathering anything: a first pass counts
the tokens before it within its partition, prefix sums over the partitions' totals give each
partition's start, and a second pass cuts every document at the window borders.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from pathlib import Path
from struct import pack as pack_numbers

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from inkprint.llm.bpe import byte_alphabet
from inkprint.llm.tables import read_table, stored

# Latin and Cyrillic letters, then marks that end a sentence or a part of it.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+)([.,;:!?]*)")
# Words whose ids a Python worker remembers; it forgets them all when there are more. With
# longer words left out, they take about 100 MB at most.
REMEMBERED_WORDS = 400_000
REMEMBERED_BYTES = 48


class WordTokenizer(dict):
    """Token ids of white-space separated words as bytes, each word tokenized once.

    For tokenizers that never join across white space and give no token for it. If the
    tokenizer also lower-cases letters and parts them from marks, as byte-level characters,
    plain words go straight to its merges, which is far quicker than its general path.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.merge = self.tokenizer.model.tokenize
        self.characters = {byte: character for character, byte in byte_alphabet().items()}
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.plain = bool(normalizer and splitter) and [piece for piece, _ in splitter.pre_tokenize_str(
            normalizer.normalize_str("Éa,"))] == [self.byte_level("éa"), ","]

    def byte_level(self, text: str) -> str:
        return text if text.isascii() else text.encode().decode("latin-1").translate(self.characters)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        plain = PLAIN_WORD.fullmatch(text) if self.plain else None
        if plain and plain[2]:
            packed = self[plain[1].encode()] + self[plain[2].encode()]
        else:
            ids = ([token.id for token in self.merge(self.byte_level(text.lower()))] if plain
                   else self.tokenizer.encode(text, add_special_tokens=False).ids)
            packed = pack_numbers(f"<{len(ids)}{self.type.char}", *ids)
        if len(word) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: bytes | None) -> bytes:
        return b"".join(map(self.__getitem__, text.split())) if text else b""


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a definition file's text, kept while a Python worker lives."""
    return WordTokenizer(definition)


def pack(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = 4096, end_id: int = 2) -> DataFrame:
    """Pieces of documents placed in sequences of `sequence_tokens` tokens.

    Each document's ids, followed by `end_id`, lie in consecutive pieces; a null or empty text
    is just `end_id`. Columns: `doc_id`; `start`, the ids of the document before the piece;
    `length`; `ids`, as little-endian unsigned 32-bit numbers; `doc_tokens`, the document's
    length; `sequence_id`; and `offset`, the piece's place in its sequence. Only the last
    sequence can be shorter than the others. A repeated row is packed each time; an empty
    table gives no piece.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition.value)
        end = np.array([end_id], tokenizer.type).tobytes()
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [tokenizer.encode(t) + end for t in batch.column("text").cast(pa.binary()).to_pylist()]
            tokens = np.array([len(x) for x in ids], np.int64) // tokenizer.type.itemsize
            places = before + np.append(0, tokens.cumsum())
            before = int(places[-1])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "part": pa.array([part] * len(ids), pa.int32()),
                "place": places[:-1], "tokens": tokens, "ids": pa.array(ids, pa.binary())})

    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    tokenized = stored(rows.mapInArrow(
        tokenize, f"doc_id {id_type}, part int, place long, tokens long, ids binary"), "tokenized")
    totals = {r.part: r.n for r in tokenized.groupBy("part").agg(F.sum("tokens").alias("n")).collect()}
    parts = sorted(totals)
    starts = dict(zip(parts, accumulate((totals[p] for p in parts), initial=0)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pieces = [], []
            columns = (batch.column(c).to_pylist() for c in ("part", "place", "tokens", "ids"))
            for row, (part, place, tokens, packed) in enumerate(zip(*columns)):
                ids = np.frombuffer(packed, f"<u{len(packed) // tokens}").astype("<u4").tobytes()
                first = starts[part] + place
                at = 0
                while at < tokens:
                    sequence, offset = divmod(first + at, sequence_tokens)
                    length = min(sequence_tokens - offset, tokens - at)
                    rows.append(row)
                    pieces.append((at, length, ids[4 * at:4 * (at + length)], tokens, sequence, offset))
                    at += length
            names = ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id").take(pa.array(rows, pa.int32()))}
                | {n: pa.array([p[i] for p in pieces], pa.binary() if n == "ids" else pa.int64())
                   for i, n in enumerate(names)})

    return tokenized.mapInArrow(cut, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, "
                                     "sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All of `documents` in sequences of 4096 tokens, each piece with a checksum of its ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, folder, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
