"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import (
    to_bytes_and_offsets,
    splitmix64_finalize,
    lengths_to_offsets,
    concat_ranges,
)

# Lookup tables that mark which byte values are word characters.
NON_WHITESPACE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_MASK = bytes(bytes([byte]).isalnum() for byte in range(256))

# Odd multipliers for two independent polynomial hashes.
FIRST_HASH_BASE = 0x9E3779B97F4A7C15
SECOND_HASH_BASE = 0xD1342543DE82EF95

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch. Null texts have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has ``counts[t]`` words starting at ``offsets[t]``.
    """

    def __init__(
        self, texts: pa.Array, word_byte_mask: bytes = NON_WHITESPACE_MASK
    ) -> None:
        padded_texts = pc.binary_join_element_wise(
            b"", texts.cast(pa.binary()).fill_null(b""), b" "
        )
        data, text_offsets = to_bytes_and_offsets(padded_texts)
        data += b" " * 8
        in_word = np.frombuffer(data.translate(word_byte_mask), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])

        self.data = np.frombuffer(data, np.uint8)
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)
        self.hashes = self._hash_words()

    def run_hashes(
        self,
        ngram_starts: np.ndarray,
        lengths: np.ndarray | int,
        base: int = FIRST_HASH_BASE,
    ) -> np.ndarray:
        """Compute a 64-bit rolling hash of each word n-gram, at a cost independent of its length."""
        powers = np.cumprod(np.full(len(self.hashes), base, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(self.hashes), pow(base, -1, 1 << 64), np.uint64)
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.hashes * powers)]
        )
        return splitmix64_finalize(
            (prefix_sums[ngram_starts + lengths] - prefix_sums[ngram_starts])
            * inverse_powers[ngram_starts]
        )

    def has_successor(self) -> np.ndarray:
        """Return a boolean mask of the words that are followed by another word in the same text."""
        has_next = np.ones(len(self.hashes), bool)
        has_next[self.offsets[1:][self.counts > 0] - 1] = False
        return has_next

    def _hash_words(self) -> np.ndarray:
        """Hash each word in 8-byte chunks; most words fit in a single chunk."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return splitmix64_finalize(
                chunks + remaining.view(np.uint64) * np.uint64(FIRST_HASH_BASE)
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, tail_chunk_counts)
        byte_offsets = 8 * concat_ranges(1, tail_chunk_counts)
        tail_hashes = hash_chunks(
            self.starts[word_indices] + byte_offsets,
            lengths[word_indices] - byte_offsets,
        )
        hashes[long_indices] = splitmix64_finalize(
            hashes[long_indices]
            + np.add.reduceat(tail_hashes, lengths_to_offsets(tail_chunk_counts)[:-1])
        )
        return hashes


def hash_bigrams(hashes: np.ndarray, bigram_starts: np.ndarray) -> np.ndarray:
    """Hash the pair of consecutive elements at each index in ``bigram_starts``."""
    return splitmix64_finalize(
        hashes[bigram_starts] * np.uint64(SECOND_HASH_BASE) + hashes[bigram_starts + 1]
    )
