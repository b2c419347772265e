"""Vectorised tokenisation and word/n-gram hashing for Arrow text batches, with no per-word Python objects."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Intermediate arrays use about 50x this much memory.
CHUNK_BYTES = 1 << 20
SPAN_ARROW_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
SPANS_SCHEMA = "array<struct<start: int, end: int>>"

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

WordRule = Callable[[np.ndarray], np.ndarray]


def not_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes, treating only ASCII whitespace as a delimiter."""
    return (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of word bytes, treating every non-alphanumeric ASCII character as a delimiter."""
    return (
        (data >= 0x80)
        | (data - np.uint8(ord("0")) < 10)
        | ((data | 0x20) - np.uint8(ord("a")) < 26)
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``size`` bytes of ``text``, not counting each slice's first row."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
            )
            // size
        )
        bounds = find_run_boundaries(chunk_ids)
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield batch.slice(start, end - start)
    # Python workers are reused and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def span_array(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Build an Arrow struct array of (``start``, ``end``) spans."""
    return pa.StructArray.from_arrays(
        [pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
        fields=list(SPAN_ARROW_TYPE),
    )


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts, with words indexed consecutively across the batch."""

    data: np.ndarray
    """Concatenated UTF-8 bytes of the texts, each terminated by a line feed."""
    text_starts: np.ndarray
    """Byte offset of each text, followed by the end offset of the last."""
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    """Index of each text's first word, followed by the total word count."""

    @classmethod
    def of(cls, texts: pa.Array, word_rule: WordRule = not_whitespace) -> "Words":
        """Tokenise the texts. A null text yields no words."""
        binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
        empty, line_feed = (
            pa.scalar(value, pa.large_binary()) for value in (b"", b"\n")
        )
        _, offsets_buffer, data_buffer = pc.binary_join_element_wise(
            binary_texts, empty, line_feed
        ).buffers()
        text_starts = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
        data = np.frombuffer(data_buffer, np.uint8, text_starts[-1])
        boundaries = np.flatnonzero(np.diff(word_rule(data), prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """Word count of each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """Index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    @property
    def opening(self) -> np.ndarray:
        """Boolean mask marking the first word of each text."""
        is_first = np.zeros(len(self) + 1, bool)
        is_first[self.offsets] = True
        return is_first[:-1]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hash_bytes(self.starts, self.ends)

    def hash_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range, reading the whole range in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = ends - starts
        hashes = (
            mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * _GOLDEN_GAMMA
        )

        long_ids = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_ids] - 1) >> 3
        range_ids = np.repeat(long_ids, tail_counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(long_ids), tail_counts)
        tail_blocks = (
            uint64_view[starts[range_ids] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - byte_offsets, 8)]
        )
        hashes[long_ids] += np.add.reduceat(
            mix64(tail_blocks + byte_offsets.view(np.uint64) * _GOLDEN_GAMMA),
            counts_to_offsets(tail_counts)[:-1],
        )
        return mix64(hashes)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the substring for each byte range."""
        raw_bytes = self.data.tobytes()
        substrings = [
            raw_bytes[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return pa.array(substrings, pa.binary()).view(pa.string())

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end index of each run of flagged words within a text."""
        continues_run = mask & np.roll(mask, 1) & ~self.opening
        return (
            np.flatnonzero(mask & ~continues_run),
            np.flatnonzero(mask & ~np.roll(continues_run, -1)) + 1,
        )


class RollingHash:
    """Polynomial rolling hash that uses prefix sums to hash any span of words in constant time."""

    def __init__(self, word_hashes: np.ndarray, seed: int = 0):
        base = int(mix64(np.array([seed + 1], np.uint64))[0]) & ~7 | 3
        self._inverse_powers = np.cumprod(
            np.full(len(word_hashes) + 1, pow(base, -1, 1 << 64), np.uint64)
        )
        terms = mix64(word_hashes + np.uint64(seed)) if seed else word_hashes
        self._sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(
            terms * np.cumprod(np.full(len(terms), base, np.uint64)), out=self._sums[1:]
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each word span ``[starts[i], ends[i])``."""
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )
