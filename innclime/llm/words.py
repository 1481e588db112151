"""Splitting a batch of texts into words, and words into character n-grams."""

import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from innclime.llm.arrays import (
    Strings,
    lengths_to_offsets,
    expand_ranges,
    find_true_runs,
)


class Words(NamedTuple):
    """The ordered words of a batch of texts, with per-text offsets and per-word byte positions."""

    strings: Strings
    offsets: np.ndarray
    positions: np.ndarray


def split_on_whitespace(texts: Strings) -> Words:
    """Split texts on ASCII whitespace and append a single space to each word."""
    data = texts.data
    words = _runs_to_words(texts, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))
    word_bytes, offsets = words.strings
    padded = np.insert(word_bytes, offsets[1:], 0x20)
    return words._replace(strings=Strings(padded, offsets + np.arange(len(offsets))))


def extract_letter_words(texts: Strings) -> Words:
    """Extract runs of letters and combining marks in any script."""
    return _runs_to_words(texts, flag_characters(texts.data, _is_letter_or_mark))


def dictionary_encode_lowercase(words: Strings) -> tuple[pa.StringArray, np.ndarray]:
    """Return the distinct lowercased words and the dictionary index of each input word."""
    distinct_words, word_ids = words.distinct()
    encoded = pc.utf8_lower(distinct_words.cast(pa.string())).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()[word_ids]


def flag_characters(data: np.ndarray, predicate: Callable[[str], bool]) -> np.ndarray:
    """Return a per-byte mask of the characters that satisfy ``predicate``. Requires valid UTF-8."""
    mask = np.array([byte < 0x80 and predicate(chr(byte)) for byte in range(256)]).take(
        data
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    distinct = np.unique(code_points)
    matches = np.array([predicate(chr(code_point)) for code_point in distinct], bool)
    mask[non_ascii] = matches[np.searchsorted(distinct, code_points)][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return mask


def character_ngrams(
    words: pa.StringArray, n: int
) -> tuple[pa.StringArray, np.ndarray]:
    """Return character n-grams and per-word offsets. For ``n > 1``, spaces mark word boundaries."""
    padded = Strings.of(
        pc.binary_join_element_wise("", words, "", " ") if n > 1 else words
    )
    char_offsets = np.append(
        np.flatnonzero(padded.data & 0xC0 != 0x80), len(padded.data)
    )
    word_offsets = np.searchsorted(char_offsets, padded.offsets)
    counts = np.maximum(np.diff(word_offsets) - n + 1, 0)
    starts = expand_ranges(word_offsets[:-1], counts)
    ngrams = padded.cut(char_offsets[starts], char_offsets[starts + n])
    return ngrams.to_arrow().view(pa.string()), lengths_to_offsets(counts)


def _is_letter_or_mark(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


def _runs_to_words(texts: Strings, word_mask: np.ndarray) -> Words:
    starts, ends = find_true_runs(word_mask, texts.offsets)
    strings = Strings(texts.data[word_mask], lengths_to_offsets(ends - starts))
    return Words(strings, np.searchsorted(starts, texts.offsets), starts)
