"""Vectorized tokenization of text batches into character n-grams or word hashes."""

import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE = ord(" ")
# Sentinel for the positions before a text's first character.
PADDING = 0


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash for each row of an unsigned integer matrix."""
    hashes = np.ones(len(matrix), np.uint64)
    for column in matrix.T:
        hashes ^= column
        hashes *= _HASH_MULTIPLIER
    return hashes


def sliding_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return a zero-copy view with one row per window of `width` consecutive values."""
    if len(values) < width:
        return np.empty((0, width), values.dtype)
    return np.lib.stride_tricks.sliding_window_view(values, width)


def _to_code_points(texts: Sequence[bytes], lead: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts and the start offset of each text.

    Each text is padded with `lead` leading spaces and one trailing space.
    """
    padded_texts = [f"{' ' * lead}{text.decode(errors='replace')} " for text in texts]
    padded_texts = [unicodedata.normalize("NFC", text) for text in padded_texts]
    offsets = np.cumsum([0, *map(len, padded_texts)])[:-1]
    return (
        np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32).astype(
            np.intp
        ),
        offsets,
    )


def _map_characters(
    code_points: np.ndarray, map_fn: Callable[[str], int]
) -> np.ndarray:
    """Apply `map_fn` to every character, calling it only once per distinct code point."""
    counts = np.bincount(code_points)
    lookup_table = np.zeros(len(counts), np.uint32)
    distinct_codes = np.flatnonzero(counts)
    lookup_table[distinct_codes] = [map_fn(chr(code)) for code in distinct_codes]
    return lookup_table[code_points]


def _letter_or_space(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


class CharacterGrams(NamedTuple):
    """The n-grams of a batch. Those ending in `PADDING` span text boundaries and should be ignored."""

    distinct: np.ndarray
    sequence: np.ndarray
    text_starts: np.ndarray


def character_grams(texts: Sequence[bytes], order: int) -> CharacterGrams:
    """Extract lowercase character n-grams, collapsing each run of non-letters to a single space."""
    code_points, offsets = _to_code_points(texts, lead=order)
    code_points = _map_characters(code_points, _letter_or_space)
    code_points[(offsets[:, None] + np.arange(order - 1)).ravel()] = PADDING
    is_space = code_points == _SPACE
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
    ngrams = sliding_windows(np.delete(code_points, extra_spaces), order)
    ngram_ids, unique_hashes = pd.factorize(hash_rows(ngrams), size_hint=2**14)
    unique_indices = np.empty(len(unique_hashes), np.intp)
    unique_indices[ngram_ids] = np.arange(len(ngram_ids))
    return CharacterGrams(
        ngrams[unique_indices],
        ngram_ids,
        offsets - np.searchsorted(extra_spaces, offsets),
    )


# Flags characters from scripts written without spaces; each is tokenized as its own word.
_SINGLE_CHAR_WORD_FLAG = 1 << 21


def _encode_word_character(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return 0
    is_wide = unicodedata.east_asian_width(character) == "W"
    return ord(character.lower()[0]) | _SINGLE_CHAR_WORD_FLAG * is_wide


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return one hash per word, and the `len(texts) + 1` offsets that delimit each text's words.

    A word is a run of letters and digits. Hashing is case-insensitive.
    """
    code_points, offsets = _to_code_points(texts, lead=1)
    code_points = _map_characters(code_points, _encode_word_character)
    in_word = code_points > 0
    is_single_char = code_points >= _SINGLE_CHAR_WORD_FLAG
    is_boundary = (
        (in_word[1:] != in_word[:-1]) | is_single_char[1:] | is_single_char[:-1]
    )
    starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
    ends = np.flatnonzero(is_boundary & in_word[:-1]) + 1
    # Compute each word's polynomial hash from prefix sums, then scale all words to the same degree.
    powers = np.cumprod(np.full(len(code_points), _HASH_MULTIPLIER))
    prefix_sums = np.cumsum(powers * code_points)
    hashes = (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * powers[
        len(code_points) - starts
    ]
    hashes *= np.uint64(pow(int(_HASH_MULTIPLIER), -len(code_points), 2**64))
    hashes ^= hashes >> np.uint64(29)
    return hashes, np.append(np.searchsorted(starts, offsets), len(starts))
