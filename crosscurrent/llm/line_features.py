"""Extract line-level features for the quality classifier. No feature depends on a language or a word list."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crosscurrent.llm.words import Ragged, lengths_to_offsets, run_indices, split_words

_LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL = range(6)

# Sentence-ending punctuation, and the other punctuation common in prose.
_TERMINAL_PUNCTUATION = ".!?…。！？"
_INNER_PUNCTUATION = ",;:'\"()-–—‘’“”«»¿¡、，"

N_FEATURES = 18


class LineFeatures(NamedTuple):
    """Line features for a batch of texts. ``features`` and ``sizes`` cover only non-blank (``filled``) lines."""

    bounds: np.ndarray
    filled: np.ndarray
    features: np.ndarray
    sizes: np.ndarray

    @property
    def chain_lengths(self) -> np.ndarray:
        """The number of non-blank lines in each text."""
        return np.diff(lengths_to_offsets(self.filled)[self.bounds])


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N":
        return _DIGIT
    return (
        _STOP
        if character in _TERMINAL_PUNCTUATION
        else _PAUSE if character in _INNER_PUNCTUATION else _SYMBOL
    )


def _character_counts(vocabulary: pa.StringArray) -> np.ndarray:
    """Return character counts with one row per character class and one column per word."""
    code_points = np.frombuffer(
        "".join(vocabulary.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    )
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    char_classes = np.zeros(unique_code_points[-1] + 1, np.int64)
    char_classes[unique_code_points] = [
        _classify_character(chr(code_point)) for code_point in unique_code_points
    ]
    flat_indices = char_classes[code_points] * len(vocabulary) + run_indices(
        pc.utf8_length(vocabulary).to_numpy()
    )
    return (
        np.bincount(flat_indices, minlength=(_SYMBOL + 1) * len(vocabulary))
        .reshape(-1, len(vocabulary))
        .astype(np.int32)
    )


def _flag_repeated_ngrams(
    word_ids: np.ndarray, group_ids: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Flag each position where the n-gram ending there occurs more than once within the same group."""
    hashes = group_ids.astype(np.uint64)
    for lag in range(ngram_size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        lagged = slice(max(len(word_ids) - lag, 0))
        hashes[lag:] += np.where(
            group_ids[lag:] == group_ids[lagged], word_ids[lagged] + 1, 0
        ).astype(np.uint64)
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[order[duplicate_indices]] = is_repeated[
        order[duplicate_indices + 1]
    ] = True
    return is_repeated


def extract_line_features(texts: pa.StringArray) -> LineFeatures:
    """Split texts on newlines and compute features for every line with at least one word."""
    lines = pc.split_pattern(texts, "\n")
    vocabulary, words_by_line = split_words(lines.values)
    offsets = lines.offsets.to_numpy()
    has_words = words_by_line.lengths > 0
    word_ids = words_by_line.values
    if not len(word_ids):
        return LineFeatures(offsets, has_words, np.empty((0, N_FEATURES)), np.empty(0))
    line_starts = words_by_line.bounds[:-1][has_words]
    n_words = words_by_line.lengths[has_words]

    def sum_per_line(word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values, line_starts, dtype=np.int64)

    counts = _character_counts(vocabulary)
    word_lengths = counts.sum(axis=0)
    n_letters = counts[_LOWER] + counts[_UPPER]
    n_chars = sum_per_line(word_lengths[word_ids])
    word_flags = [
        ((n_letters == word_lengths) & (word_lengths <= 3))[word_ids],
        (n_letters == 0)[word_ids],
        (counts[_SYMBOL] > 0)[word_ids],
        (counts[_UPPER] > 1)[word_ids],
        (word_lengths - n_letters - counts[_DIGIT] > 1)[word_ids],
        _flag_repeated_ngrams(word_ids, run_indices(n_words), 1),
        _flag_repeated_ngrams(word_ids, run_indices(n_words), 2),
        _flag_repeated_ngrams(
            word_ids,
            run_indices(Ragged(word_ids, words_by_line.bounds[offsets]).lengths),
            4,
        ),
    ]
    features = [
        *[
            sum_per_line(counts[char_class][word_ids]) / n_chars
            for char_class in (_UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL)
        ],
        *[sum_per_line(flag) / n_words for flag in word_flags],
        np.tanh(n_chars / n_words / 10),
        n_words**-0.5,
        n_words / (n_words + 200),
        counts[_UPPER][word_ids[line_starts]] > 0,
        counts[_STOP][word_ids[line_starts + n_words - 1]] > 0,
    ]
    return LineFeatures(
        offsets, has_words, np.stack(features, axis=1), n_chars + n_words
    )


def add_neighbour_features(features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features and a bias term to each line's features.

    At a text boundary, a line replaces its missing neighbour, so single-line texts are scored like any other.
    """
    offsets = lengths_to_offsets(lengths)
    text_indices = run_indices(lengths)
    line_indices = np.arange(len(features))
    prev_indices = np.maximum(line_indices - 1, offsets[text_indices])
    next_indices = np.minimum(line_indices + 1, offsets[text_indices + 1] - 1)
    return np.hstack(
        [
            features,
            features[prev_indices],
            features[next_indices],
            np.ones((len(features), 1)),
        ]
    )
