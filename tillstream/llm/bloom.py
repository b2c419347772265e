"""Bloom filters built from DataFrame functions, and joins that use them to avoid shuffling text.

This is a *blocked* Bloom filter: a key's hash, called its *probe*, selects one 64-bit word and four
bits in it. The words are stored as a table of small pages, so a membership test is one lookup in a
broadcast join.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bitwise_not,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from tillstream.operators.joins import lookup
from tillstream.session import Materializer, materialize

# Caps the broadcast bit array at 128 MB. An overfull filter has more false positives but no false negatives.
MAX_WORDS = 1 << 24
_PAGE_BITS = 4
_PROBES_PER_WORD = 4
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24
_PROBE_MASK = (1 << 48) - 1


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``size`` words (a power of two), with a false positive rate of about 1 in 200."""

    pages: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> "BloomFilter":
        """Build a filter from a column's values. ``rows`` is scanned more than once, so it should be materialised."""
        return cls._of_probes(rows.select(_probe(key).alias("probe")))

    @classmethod
    def of_repeats(
        cls, rows: DataFrame, key: str, materializer: Materializer = materialize
    ) -> "BloomFilter":
        """Build a filter from a column's duplicate values.

        Each task counts its probes at the maximum filter size, and only these counts are shuffled.
        Probes that occur more than once are then inserted into a filter sized to fit them.
        """
        probe_counts_df = rows.groupBy(_probe(key).alias("probe")).count()
        return cls._of_probes(
            materializer(probe_counts_df.where(col("count") > 1).select("probe"))
        )

    @classmethod
    def _of_probes(cls, probes_df: DataFrame) -> "BloomFilter":
        size = min(MAX_WORDS, 1 << (probes_df.count() // _PROBES_PER_WORD).bit_length())
        (page, word), mask = _locate_probe(col("probe"), size), _build_bit_mask(
            col("probe")
        )
        masks_df = probes_df.select(
            page.alias("_page"), word.alias("word"), mask.alias("bits")
        )
        words = (
            expr(f"bit_or(if(word = {word}, bits, 0))")
            for word in range(1 << _PAGE_BITS)
        )
        return cls(masks_df.groupBy("_page").agg(array(*words).alias("_words")), size)

    def hits(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._tested(rows, key, "left_semi")

    def misses(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._tested(rows, key, "left_anti")

    def _tested(self, rows: DataFrame, key: str, how: str) -> DataFrame:
        (page, word), mask = _locate_probe(col("_probe"), self.size), _build_bit_mask(
            col("_probe")
        )
        join_condition = (page == col("_page")) & (
            mask.bitwiseAND(bitwise_not(col("_words")[word])) == 0
        )
        # The explode stops the optimiser from inlining an expensive key expression into each use of the probe.
        probed_df = rows.withColumn("_probe", explode(array(_probe(key))))
        return probed_df.join(broadcast(self.pages), join_condition, how).drop("_probe")


def _probe(key: str) -> Column:
    return xxhash64(key).bitwiseAND(_PROBE_MASK)


def _locate_probe(probe: Column, size: int) -> tuple[Column, Column]:
    """Return a probe's page index and its word index within that page."""
    word = shiftright(probe, _WORD_SHIFT).bitwiseAND(size - 1).cast("int")
    return shiftright(word, _PAGE_BITS), word.bitwiseAND((1 << _PAGE_BITS) - 1)


def _build_bit_mask(probe: Column) -> Column:
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(probe, shift).bitwiseAND(63).cast("int") for shift in _BIT_SHIFTS
    )
    return reduce(
        lambda left, right: left.bitwiseOR(right),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )


def bloom_join(
    rows: DataFrame, entries: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join wide rows to a materialised table that has few of their keys, shuffling only candidate matches."""
    bloom_filter = BloomFilter.of(entries, key)
    joined_df = lookup(bloom_filter.hits(rows, key), entries, key, how)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(
        bloom_filter.misses(rows, key), allowMissingColumns=True
    )


def exclude_doc_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``excluded_df``, keeping all columns and rows with a null id."""
    packed_df = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    return bloom_join(
        packed_df, materialize(excluded_df.select("doc_id")), "doc_id", "left_anti"
    ).select("row.*")
