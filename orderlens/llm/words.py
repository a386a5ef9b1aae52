"""Word splitting and hashing shared by all operators in this package. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.llm.arrays import (
    distinct,
    representative_indices,
    splitmix64,
    offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = 0x20

# Two unrelated odd multipliers, used to compute independent hashes of the same sequence.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def split_words(text: Column) -> Column:
    """Split a text into words. Null text returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def is_whitespace(codes: np.ndarray) -> np.ndarray:
    """Return an ASCII whitespace mask for an unsigned array of bytes or code points."""
    return (codes == SPACE) | (codes - 0x09 <= 0x0D - 0x09)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word `w` is `data[starts[w]:ends[w]]` and belongs to text `rows[w]`. Text `t` contains words
    `first[t]` to `first[t + 1]` (exclusive). Its bytes start at `bounds[t]` and end with a space terminator.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split texts into words, treating nulls as empty. `lower` lowercases ASCII letters only."""
        data, bounds = unpack_binary(texts.fill_null(""), np.uint8)
        data = np.insert(data, bounds[1:], SPACE)
        bounds = bounds + np.arange(len(bounds))
        if lower:
            data |= (data - ord("A") < 26).view(np.uint8) << 5
        starts, ends = (
            np.flatnonzero(np.diff(is_whitespace(data), prepend=True))
            .reshape(-1, 2)
            .T.copy()
        )
        word_offsets = np.searchsorted(starts, bounds)
        return cls(
            data,
            bounds,
            starts,
            ends,
            word_offsets,
            np.repeat(np.arange(len(texts)), np.diff(word_offsets)),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.starts, self.ends)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every sliding window of `length` words that fits within one text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - length + 1, 0))

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words and the dictionary index of each occurrence."""
        return dictionary_encode_spans(self.data, self.starts, self.ends)


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading eight bytes at a time."""
    chunks = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return splitmix64(
            splitmix64(chunks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * HASH_BASES[0]
        )

    sizes = ends - starts
    hashes = hash_chunks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    extra_chunk_counts = (sizes[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, extra_chunk_counts)
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    np.add.at(
        hashes,
        span_indices,
        hash_chunks(
            starts[span_indices] + chunk_offsets, sizes[span_indices] - chunk_offsets
        ),
    )
    return hashes


def hash_sequences(
    hashes: np.ndarray,
    starts: np.ndarray,
    length: np.ndarray | int,
    base: int = HASH_BASES[0],
) -> np.ndarray:
    """Compute a 64-bit rolling hash of `length` consecutive hashes from each start index."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), base, np.uint64)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(len(hashes), pow(base, -1, 2**64), np.uint64))
    return splitmix64(
        (prefix_sums[starts + length] - prefix_sums[starts]) * inverse_powers[starts]
    )


def dictionary_encode_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode UTF-8 byte spans, returning the distinct strings and each span's index into them."""
    keys, key_indices = distinct(hash_bytes(data, starts, ends))
    representatives = representative_indices(key_indices, len(keys))
    sizes = ends[representatives] - starts[representatives]
    return (
        pack_binary(
            data[concat_ranges(starts[representatives], sizes)], offsets(sizes)
        ).view(pa.large_string()),
        key_indices,
    )
