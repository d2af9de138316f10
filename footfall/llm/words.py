"""Tokenize batches of text into words and word n-grams, as NumPy arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd multipliers of the SplitMix64 generator.
_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every input bit affects every output bit."""
    for multiplier in _MULTIPLIERS:
        values = values * multiplier
        values ^= values >> np.uint64(31)
    return values


def hash_each(items: Iterable[bytes]) -> np.ndarray:
    """Return the 64-bit hash of each byte string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts, dictionary-encoded as indices into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into words, treating null as an empty string."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = word_lists.flatten()
        is_word = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(pa.array(is_word)).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def hashes(self, vocabulary: pa.Array | None = None) -> np.ndarray:
        """Hash each word, or its corresponding entry in a replacement `vocabulary` if given."""
        vocabulary = self.vocabulary if vocabulary is None else vocabulary
        return hash_each(vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False))[
            self.codes
        ]

    def spans(self) -> list[tuple[int, int]]:
        """Return the start and exclusive end word index of each text."""
        bounds = self.offsets.tolist()
        return list(zip(bounds, bounds[1:]))


def ngram_hashes(tokens: np.ndarray, max_n: int) -> list[np.ndarray]:
    """Return the hash of the n-gram starting at each position, for n from 1 to `max_n`."""
    ngrams = [tokens]
    for length in range(1, max_n):
        ngrams.append(mix64(ngrams[-1][:-1]) + tokens[length:])
    return ngrams


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each ASCII-lowercased text's distinct `width`-word shingles as sorted hashes.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    ngrams = ngram_hashes(words.hashes(), width)
    sets = []
    for start, end in words.spans():
        length = max(1, min(width, end - start))
        sets.append(distinct(ngrams[length - 1][start : end - length + 1]))
    return sets
