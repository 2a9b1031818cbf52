"""Vectorized 64-bit hashing of words and n-grams for batches of texts."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from termcast.llm.batches import lengths_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], dtype=np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def extend_ngram_hashes(
    prefix_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Return the hash of each n-gram extended by one word."""
    return mix64(prefix_hashes * _GOLDEN_RATIO_64 + word_hashes)


@dataclass(frozen=True)
class Words:
    """Word hashes for a batch of texts. Those of text i are `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Words":
        data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), dtype=np.uint8)
        is_space = (data == 32) | (data - 9 <= 4)
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2]
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        return cls(
            _hash_spans(data, starts, ends - starts),
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def ngrams(self, max_n: int) -> list[np.ndarray]:
        """Hash the n-gram ending at each word for n from 1 to `max_n`, truncating at the start of its text."""
        text_starts = self.offsets[:-1][self.counts > 0]
        ngram_hashes = [self.hashes]
        while len(ngram_hashes) < max_n:
            extended = extend_ngram_hashes(np.roll(ngram_hashes[-1], 1), self.hashes)
            extended[text_starts] = self.hashes[text_starts]
            ngram_hashes.append(extended)
        return ngram_hashes


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span by summing the hashes of its 8-byte chunks. Most words fit in a single chunk."""
    chunk_view = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    sums = mix64(chunk_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    chunk_offsets = lengths_to_offsets(n_extra_chunks)[:-1]
    span_idx = np.repeat(long_spans, n_extra_chunks)
    byte_offsets = 8 * (
        np.arange(len(span_idx)) - np.repeat(chunk_offsets, n_extra_chunks) + 1
    )
    chunks = (
        chunk_view[starts[span_idx] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - byte_offsets, 8)]
    )
    sums[long_spans] += np.add.reduceat(
        extend_ngram_hashes(byte_offsets.view(np.uint64), chunks), chunk_offsets
    )
    return extend_ngram_hashes(lengths.view(np.uint64), sums)
