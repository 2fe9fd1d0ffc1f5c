"""Byte-level BPE encoding by forced boundaries, and decoding.

Two bytes that stand side by side in no vocabulary token can never be merged, so a text may
be cut between them. The pieces that the tokenizer splits a text into are cut at all such
places, the fragments are encoded on their own and their ids joined.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from inkprint.llm.tables import read_table

# Unicode white space. A piece never continues from other characters into white space.
SPACE = "\t-\r \x85\xa0  -     　"
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# Chunks whose ids a Python worker remembers; it forgets them all when there are more.
# Longer chunks are not remembered, so that they take about 100 MB at most.
REMEMBERED_CHUNKS = 400_000
REMEMBERED_CHARACTERS = 48


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the other bytes for the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteTokenizer(dict):
    """Encoder and decoder of a byte-level BPE vocabulary; maps chunks of text to their ids."""

    def __init__(self, definition: str):
        super().__init__()
        tokenizer = Tokenizer.from_str(definition)
        self.split, self.merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.special_text = re.compile("(" + ("|".join(map(re.escape, self.special)) or r"(?!)") + ")")
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self.neighbours = {token[i:i + 2] for token in vocabulary for i in range(len(token) - 1)}
        alphabet = byte_alphabet()
        self.bytes = {i: bytes(map(alphabet.__getitem__, token)) for token, i in vocabulary.items()}
        self.bytes |= {i: text.encode() for text, i in self.special.items()}

    def fragments(self, piece: str) -> Iterator[str]:
        """`piece` cut wherever no token holds the two characters side by side."""
        start = 0
        for i in range(1, len(piece)):
            if piece[i - 1:i + 1] not in self.neighbours:
                yield piece[start:i]
                start = i
        yield piece[start:]

    def __missing__(self, chunk: str) -> bytes:
        ids: list[int] = []
        for part in self.special_text.split(chunk):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                ids += [token.id for piece, _ in self.split(part) for fragment in self.fragments(piece)
                        for token in self.merge(fragment)]
        packed = np.array(ids, "<u4").tobytes()
        if len(chunk) <= REMEMBERED_CHARACTERS:
            if len(self) >= REMEMBERED_CHUNKS:
                self.clear()
            self[chunk] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self.__getitem__, CHUNK.findall(text))) if text else b""

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def byte_tokenizer(definition: str) -> ByteTokenizer:
    """The tokenizer of a definition file's text, kept while a Python worker lives."""
    return ByteTokenizer(definition)


def _mapped(rows: DataFrame, tokenizer_file: str, source: str, target: str, method: str) -> DataFrame:
    definition = rows.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    kind = pa.binary() if target == "ids" else pa.string()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = getattr(byte_tokenizer(definition.value), method)
        for batch in batches:
            kept = {n: batch.column(n) for n in batch.schema.names if n != target}
            yield pa.RecordBatch.from_pydict(
                kept | {target: pa.array(map(change, batch.column(source).to_pylist()), kind)})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != target)
    return rows.mapInArrow(run, f"{schema}, {target} {'binary' if target == 'ids' else 'string'}")


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """`doc_id` and `ids`, the tokens of `text` as little-endian unsigned 32-bit numbers.

    No special token is added; those written out in a text get their own id. A null text is an
    empty one and has no ids. Other columns are ignored.
    """
    return _mapped(docs.select("doc_id", "text"), tokenizer_file, "text", "ids", "encode").select("doc_id", "ids")


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """`encoded` with the `text` of its `ids`; special tokens are written out."""
    return _mapped(encoded, tokenizer_file, "ids", "text", "decode")


def tokenized_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and checksums of the ids and of the decoded text for all of `documents`."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    both = decode(encode(read_table(spark, folder, "documents"), tokenizer), tokenizer)
    return both.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
