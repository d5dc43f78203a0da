"""Detect words obfuscated to evade filters using leetspeak, separators between letters, or repeated letters."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from eventgate.llm.arrays import pack_strings
from eventgate.llm.words import Words

# Leetspeak substitutions. An asterisk can replace any letter, so it is left unchanged and costs one edit.
_SIGNS, _LETTERS = b"!@$*", b"ias*"
# Separators between the letters of a spelled-out word.
_SEPARATORS = b" .-_"
_LEETSPEAK_TABLE = bytes.maketrans(_SIGNS, _LETTERS)
_REPEATED_LETTERS = re.compile(rb"([a-z])\1{2,}")


class Obfuscations(NamedTuple):
    """Candidate word spans in a batch, from ``firsts`` to ``lasts`` inclusive, and their normalized spellings."""

    firsts: np.ndarray
    lasts: np.ndarray
    spellings: pa.Array


def find_obfuscations(texts: pa.Array, words: Words) -> Obfuscations:
    """Find and normalize obfuscated words in lowercase texts.

    For example, ``tr@in``, ``t.r.a.i.n`` and ``traaaain`` all normalize to ``train``. Spans never cross texts.
    """
    data, _ = pack_strings(texts)
    delimiters = data[words.ends[:-1]]
    is_single_char = words.ends - words.begins == 1
    is_joiner = (
        np.isin(delimiters, list(_SIGNS))
        | np.isin(delimiters, list(_SEPARATORS))
        & is_single_char[1:]
        & is_single_char[:-1]
    )
    is_continuation = np.zeros(len(words.begins) + 1, bool)
    is_continuation[1:-1] = is_joiner & (words.begins[1:] == words.ends[:-1] + 1)
    is_continuation[words.offsets] = False
    first_words = np.flatnonzero(~is_continuation[:-1])
    last_words = np.flatnonzero(~is_continuation[1:])

    begins = words.begins[first_words]
    ends = words.ends[last_words]
    triple_offsets = np.flatnonzero((data[2:] == data[1:-1]) & (data[2:] == data[:-2]))
    candidates = np.flatnonzero(
        (last_words > first_words)
        | (triple_offsets.searchsorted(begins) < triple_offsets.searchsorted(ends - 2))
    )
    spellings = [_deobfuscate(data[begins[i] : ends[i]].tobytes()) for i in candidates]
    return Obfuscations(
        first_words[candidates],
        last_words[candidates],
        pa.array(spellings, pa.string()),
    )


def _deobfuscate(obfuscated: bytes) -> str:
    return _REPEATED_LETTERS.sub(
        rb"\1", obfuscated.translate(_LEETSPEAK_TABLE, _SEPARATORS)
    ).decode()
