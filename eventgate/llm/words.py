"""Vectorized tokenization of text batches, without creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventgate.llm.arrays import pack_strings, unpack_strings

# Non-alphanumeric ASCII bytes are word separators.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WORD_BYTE_MASK = bytes(byte not in _SEPARATORS for byte in range(256))
_LOWERCASE_TABLE = bytes(range(256)).lower()


class Words(NamedTuple):
    """A tokenized batch: all words in order, their byte spans in the packed texts, and each text's first word index."""

    values: pa.Array
    begins: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def symbols(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode each word as its 1-based index in ``vocabulary``. Out-of-vocabulary words map to 0."""
        return pc.index_in(self.values, vocabulary).fill_null(-1).to_numpy() + 1


def split_words(texts: pa.Array) -> Words:
    """Tokenize non-null texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    data, offsets = pack_strings(texts)
    raw = data.tobytes()
    is_word_byte = np.frombuffer(raw.translate(_WORD_BYTE_MASK), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    values = unpack_strings(raw.translate(_LOWERCASE_TABLE, _SEPARATORS), ends - starts)
    return Words(values, starts, ends, np.searchsorted(starts, offsets))
