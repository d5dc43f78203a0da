"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate.llm.arrays import lengths_to_offsets
from eventgate.llm.frames import utf8_bytes, with_arrow_columns

# The GPT-2 pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 1 << 15
MAX_RANK_FILE_BYTES = 64 << 20
# No SPLIT_PATTERN match crosses from non-whitespace into whitespace, or from a word into punctuation.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[.,;:!?/、。，！？]")


def encode(
    documents: DataFrame,
    rank_file: str,
    text: str = "text",
    piece_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Tokenize each text into a ``token_ids`` column, without truncation or special tokens.

    Long texts are encoded in chunks of about ``piece_chars`` characters, split only where tokenization is unaffected.
    Null or empty texts produce no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently,
    including duplicates, and other columns pass through. The rank file only needs to exist on the driver.
    """
    codec = _Codec(_broadcast_ranks(documents.sparkSession, rank_file), piece_chars)
    return with_arrow_columns(
        documents, codec.encode, "token_ids array<int>", utf8_bytes(text)
    )


def decode(
    documents: DataFrame, rank_file: str, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode each token list into a ``decoded`` column of raw bytes. A partial sequence may end mid-character.

    Null or empty lists decode to empty bytes. Lists containing a null or an out-of-vocabulary ID decode to null.
    """
    codec = _Codec(_broadcast_ranks(documents.sparkSession, rank_file))
    ids = F.coalesce(F.col(token_ids), F.array().cast("array<int>"))
    return with_arrow_columns(documents, codec.decode, "decoded binary", ids)


def round_trip(documents: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """Add the columns of :func:`encode` followed by :func:`decode`, using one Python worker per task instead of two."""
    codec = _Codec(_broadcast_ranks(documents.sparkSession, rank_file))
    return with_arrow_columns(
        documents,
        codec.round_trip,
        "token_ids array<int>, decoded binary",
        utf8_bytes(text),
    )


def split_at_safe_boundaries(text: str, piece_chars: int) -> Iterator[str]:
    """Split a text into chunks at the first safe token boundary after every ``piece_chars`` characters."""
    begin = 0
    while boundary := _SAFE_BOUNDARY.search(text, begin + max(piece_chars, 1)):
        yield text[begin : boundary.start()]
        begin = boundary.start()
    yield text[begin:]


def _broadcast_ranks(spark: SparkSession, rank_file: str) -> Broadcast:
    path = Path(rank_file)
    if path.stat().st_size > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{rank_file} is too large to be a rank file.")
    return spark.sparkContext.broadcast(path.read_bytes())


class _Codec:
    """A BPE encoder and decoder that initializes its tokenizers lazily, once per task."""

    def __init__(self, rank_file: Broadcast, piece_chars: int = CHUNK_CHARS) -> None:
        self._rank_file = rank_file
        self._piece_chars = piece_chars

    def encode(self, texts: pa.Array) -> dict:
        ids_per_text = [
            self._encode_text(text.decode(errors="replace"))
            for text in texts.to_pylist()
        ]
        offsets = lengths_to_offsets([len(ids) for ids in ids_per_text]).astype(
            np.int32
        )
        return {
            "token_ids": pa.ListArray.from_arrays(
                offsets, np.concatenate(ids_per_text).astype(np.int32)
            )
        }

    def decode(self, token_ids: pa.Array) -> dict:
        return {
            "decoded": pa.array(
                [self._decode_ids(ids.values) for ids in token_ids], pa.binary()
            )
        }

    def round_trip(self, texts: pa.Array) -> dict:
        encoded = self.encode(texts)
        return encoded | self.decode(encoded["token_ids"])

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        entries = (line.split() for line in self._rank_file.value.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def _encode_text(self, text: str) -> np.ndarray:
        chunks = split_at_safe_boundaries(text, self._piece_chars)
        return np.concatenate(
            [np.array(self._encode_piece(chunk), np.int32) for chunk in chunks]
        )

    def _encode_piece(self, chunk: str) -> list[int]:
        if len(chunk) <= 2 * self._piece_chars:
            return self._splitting.encode_ordinary(chunk)
        # Pre-tokenize in Python: a very long run of whitespace overflows the stack of tiktoken's regex engine.
        matches = regex.finditer(SPLIT_PATTERN, chunk)
        return [
            token
            for match in matches
            for token in self._unsplit.encode_ordinary(match[0])
        ]

    def _decode_ids(self, ids: pa.Array) -> bytes | None:
        if ids.null_count:
            return None
        values = ids.to_numpy()
        chunks = (
            values[begin : begin + CHUNK_CHARS].tolist()
            for begin in range(0, len(values), CHUNK_CHARS)
        )
        try:
            return b"".join(map(self._splitting.decode_bytes, chunks))
        except (KeyError, OverflowError):
            return None
