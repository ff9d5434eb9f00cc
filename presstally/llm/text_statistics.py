"""Document-level text quality features for any language with space-delimited words."""

from __future__ import annotations

import math
import operator
import string

import numpy as np

STATISTICS = (
    "length",
    "word_length",
    "capitals",
    "digits",
    "symbols",
    "sentence_marks",
    "short_words",
    "stutters",
    "repeated_phrases",
)

# One row per byte class: letters, uppercase letters, digits, symbols and sentence terminators.
# The lead byte of every non-ASCII character counts as a letter.
_BYTE_CLASSES = np.array(
    [
        np.isin(np.arange(256), list(class_bytes))
        for class_bytes in (
            string.ascii_letters.encode() + bytes(range(0xC0, 0x100)),
            string.ascii_uppercase.encode(),
            string.digits.encode(),
            b"#$%&*+<=>@[\\]^_`{|}~",
            b".!?",
        )
    ],
    np.int64,
)

# Additive smoothing: rates include this many pseudo-words of typical prose, so that a few words
# cannot give a short text extreme values.
_SMOOTHING_WORDS = 20


def text_statistics(text: bytes) -> list[float]:
    """Compute the ``STATISTICS`` of a UTF-8 text. All values are finite, even for empty text.

    Lengths are log-transformed and rates are square-root-transformed. This stabilises the
    within-class variance, making it nearly independent of the mean, which suits a Gaussian model.
    """
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    letters, capitals, digits, symbols, terminators = (
        _BYTE_CLASSES @ histogram
    ).tolist()
    words = text.split()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    short_words = int(np.count_nonzero((lengths > 1) & (lengths <= 3)))
    adjacent_repeats = sum(map(operator.eq, words, words[1:]))
    duplicate_trigrams = max(0, len(words) - 2) - len(
        set(map(hash, zip(words, words[1:], words[2:])))
    )

    def smoothed_rate(count: int, prior: float) -> float:
        return (count + prior * _SMOOTHING_WORDS) / (len(words) + _SMOOTHING_WORDS)

    return [
        math.log(len(words) + _SMOOTHING_WORDS),
        math.log(smoothed_rate(letters, 5.0)),
        math.sqrt(smoothed_rate(capitals, 0.1)),
        math.sqrt(smoothed_rate(digits, 0.0)),
        math.sqrt(smoothed_rate(symbols, 0.0)),
        math.sqrt(smoothed_rate(terminators, 0.1)),
        math.sqrt(smoothed_rate(short_words, 0.3)),
        math.sqrt(smoothed_rate(adjacent_repeats, 0.0)),
        math.sqrt(smoothed_rate(duplicate_trigrams, 0.0)),
    ]
