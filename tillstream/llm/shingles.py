"""Build word shingle sets, sorted with rare shingles first.

A shingle is a 64-bit integer. From the most significant bit, it holds a 4-bit corpus frequency level,
a 4-bit score that is higher for shorter words (which tend to be frequent), and a 56-bit hash. The order
does not affect the join result, but this one stops boilerplate from pairing unrelated documents.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, least, lit, log

from tillstream.llm.words import (
    RollingHash,
    Words,
    iter_chunks,
    counts_to_offsets,
    concat_ranges,
)

# Size of the frequency table in bytes, independent of corpus size.
SLOTS = 1 << 22
_COMPARISON_BATCH_BYTES = 2 << 20


def build_shingle_sets(
    texts: pa.Array, width: int, frequency_table: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as one flat array, along with per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words
    produces a single shingle covering all of them, and a text with no words produces none.
    """
    words = Words.of(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = np.minimum(starts + width, np.repeat(words.offsets[1:], counts))

    cumulative_lengths = counts_to_offsets(words.ends - words.starts)
    short_word_scores = 15 - np.minimum(
        (cumulative_lengths[ends] - cumulative_lengths[starts]) * 5 // (4 * width), 15
    )
    shingles = RollingHash(words.hashes()).hashes(starts, ends) >> np.uint64(8)
    shingles |= short_word_scores.astype(np.uint64) << np.uint64(56)
    if frequency_table is not None:
        shingles |= frequency_table[shingles.view(np.int64) & (SLOTS - 1)].astype(
            np.uint64
        ) << np.uint64(60)

    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_distinct = np.zeros(len(shingles) + 1, bool)
    is_distinct[1:-1] = shingles[1:] != shingles[:-1]
    is_distinct[offsets] = True
    distinct_indices = np.flatnonzero(is_distinct[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def build_frequency_table(docs: DataFrame, width: int) -> np.ndarray:
    """Return a level from 0 to 15 per hash slot, based on the highest document frequency of its shingles.

    All documents are scanned, but tasks emit only shingles found in multiple documents of a chunk.
    This still captures common shingles and avoids shuffling the many unique ones.
    """

    def count_shared_shingles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _COMPARISON_BATCH_BYTES):
            shingles = np.sort(build_shingle_sets(chunk["text"], width)[0]).view(
                np.int64
            )
            duplicates, counts = np.unique(
                shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True
            )
            yield pa.record_batch({"shingle": duplicates, "documents": counts + 1})

    doc_counts = (
        docs.select("text")
        .mapInArrow(count_shared_shingles, "shingle long, documents long")
        .groupBy("shingle")
        .sum("documents")
    )
    level = least(ceil(log(3.0, F.max("sum(documents)"))), lit(15)).cast("byte")
    slot = col("shingle").bitwiseAND(SLOTS - 1).cast("int")
    slot_levels = (
        doc_counts.groupBy(slot.alias("slot")).agg(level.alias("level")).toArrow()
    )
    table = np.zeros(SLOTS, np.uint8)
    table[slot_levels["slot"].to_numpy()] = slot_levels["level"].to_numpy()
    return table
