"""Mix sources by target weight into shuffled shards of equal size.

Each source's documents are concatenated in a seeded random order, and this *stream* is split into
blocks of words. Targets become exact block quotas, a splitting tree distributes the quotas across
shards, and each shard samples and shuffles its blocks. Planning uses only document sizes; texts
are shuffled only when the shards are requested.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillstream.llm.bloom import BloomFilter
from tillstream.llm.corpus import limit_arrow_batch_size
from tillstream.llm.splitting_tree import QUOTA_FIELDS, Node
from tillstream.llm.words import Words, iter_chunks
from tillstream.operators.joins import lookup
from tillstream.operators.ranking import with_global_row_number
from tillstream.session import Materializer, materialize, get_parallelism, workspace

# Number of tree levels a task expands before the nodes are repartitioned across the cluster.
LEVELS_PER_STAGE = 8
# Above roughly this many sources, they are partitioned into several trees over the same shards.
SOURCES_PER_TREE = 1 << 16
_SECTION_BITS = 12
_NODE_SCHEMA = "first long, end long, quotas array<long>"
_BLOCK_SCHEMA = (
    "stream long, epoch long, block long, words long, shard long, position long"
)
_SEGMENT_COLUMNS = ("shard", "position", "offset", "epoch", "first_word", "n_words")
_ROW_KEY = ["lot", "second_lot"]


def assign_cyclic_weights(docs_df: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with null last."""
    sources_df = materialize(docs_df.select("source").distinct())
    ranked_df = with_global_row_number(
        sources_df, [col("source").isNull(), col("source")], "rank"
    )
    weight = lit([float(weight) for weight in pattern])[
        ((col("rank") - 1) % len(pattern)).cast("int")
    ]
    return ranked_df.select("source", weight.alias("weight"))


@dataclass(frozen=True)
class Mixer:
    """Samples ``share`` times the corpus word count, using each word at most ``max_epochs`` times.

    The total is allocated to sources by weight. A source that would exceed ``max_epochs`` passes is
    capped, and the excess is redistributed among the others. The mix is deterministic for the same
    settings and rows, regardless of partitioning.
    """

    share: float = 1.0
    max_epochs: int = 2
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self):
        if (
            self.share < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                f"the share must not be negative and the sizes must be positive, got {self}"
            )

    def plan(self, docs_df: DataFrame, weights_df: DataFrame) -> "Mix":
        """Plan a mix of documents by ``source``, given a table of ``source`` and ``weight``.

        Null is treated as a regular source, and sources without a positive weight contribute nothing.
        Sizes count words delimited by ASCII whitespace, so null and empty texts have size 0, and long
        texts span many blocks. Rows are deduplicated on id, source and text; null ids are treated
        like any other. Empty input produces an empty mix.
        """
        with workspace(docs_df.sparkSession) as store:
            word_count = arrow_udf(_count_words, "long")("text").alias("size")
            sizes_df = store(
                self.keyed(docs_df)
                .select("doc_id", "stream", *_ROW_KEY, word_count)
                .distinct()
            )
            offsets_df = materialize(_with_stream_offsets(sizes_df))
            sources_df = materialize(self._targets(sizes_df, weights_df, store))
            # Materialize the blocks so Spark knows their size; otherwise it estimates one row per source.
            blocks_df = store(self._drawn_blocks(sources_df))
            return Mix(
                self,
                docs_df,
                offsets_df,
                sources_df,
                materialize(self._pieces(offsets_df, blocks_df)),
            )

    def keyed(self, docs_df: DataFrame) -> DataFrame:
        """Return the documents with a source key and two hashes that serve as both row key and sort key."""
        content_hash = xxhash64(
            lit(self.seed), "text", col("text").isNull(), self._stream()
        )
        row_hashes = (
            xxhash64(lit(salt), "doc_id", content_hash).alias(name)
            for salt, name in enumerate(_ROW_KEY)
        )
        return limit_arrow_batch_size(docs_df).select(
            col("doc_id").cast("long"), "source", "text", self._stream(), *row_hashes
        )

    def _stream(self) -> Column:
        return xxhash64(lit(self.seed), "source", col("source").isNull()).alias(
            "stream"
        )

    def _targets(
        self, sizes_df: DataFrame, weights_df: DataFrame, store: Materializer
    ) -> DataFrame:
        """Compute targets by water-filling: raise the words per unit weight until the capped sources reach the total."""
        stream_weights_df = (
            weights_df.where(col("weight") > 0)
            .groupBy(self._stream())
            .agg(F.max("weight").alias("weight"))
        )
        sources_df = (
            sizes_df.groupBy("stream")
            .agg(F.sum("size").alias("source_size"))
            .join(stream_weights_df, "stream", "left")
        )
        sources_df = store(
            sources_df.withColumn(
                "weight", coalesce(col("weight").cast("double"), lit(0.0))
            )
        )
        weight = col("weight")
        max_words = (self.max_epochs * col("source_size")).cast("double")
        words_per_weight = 0.0
        while True:
            is_capped = weight * words_per_weight >= max_words
            remaining_words = self.share * F.sum("source_size") - F.sum(
                when(is_capped, max_words).otherwise(0)
            )
            next_words_per_weight = sources_df.agg(
                try_divide(remaining_words, F.sum(when(~is_capped, weight)))
            ).first()[0]
            if (
                next_words_per_weight is None
                or next_words_per_weight <= words_per_weight
            ):
                return sources_df.select(
                    "stream",
                    "source_size",
                    least(weight * words_per_weight, max_words).alias("target"),
                )
            words_per_weight = next_words_per_weight

    def _drawn_blocks(self, sources_df: DataFrame) -> DataFrame:
        """Return the blocks sampled for every shard at the leaves of the splitting tree."""
        size, quota = col("source_size"), col("quota")
        full_epochs = expr("quota div source_size")
        remainder = quota % size
        num_blocks = full_epochs * ceil(size / self.block_words) + ceil(
            remainder / self.block_words
        )
        quotas_df = sources_df.withColumn(
            "quota", F.round("target").cast("long")
        ).where(quota > 0)
        quotas_df = quotas_df.withColumns({"first_draw": lit(0), "draws": num_blocks})
        num_sources, total_blocks = quotas_df.agg(
            count("*"), coalesce(F.sum("draws"), lit(0))
        ).first()
        num_shards = max(1, -(-total_blocks // self.shard_blocks))

        quotas_by_tree = quotas_df.groupBy(
            pmod("stream", lit(num_sources // SOURCES_PER_TREE + 1))
        )
        roots_df = quotas_by_tree.agg(
            flatten(sort_array(collect_list(array(*QUOTA_FIELDS)))).alias("quotas")
        )
        nodes_df = roots_df.select(
            lit(0).alias("first"), lit(num_shards).alias("end"), "quotas"
        )
        for _ in range(0, (num_shards - 1).bit_length(), LEVELS_PER_STAGE):
            nodes_df = nodes_df.mapInArrow(self._split, _NODE_SCHEMA).repartition(
                get_parallelism(sources_df.sparkSession), "first"
            )
        return nodes_df.mapInArrow(self._draw, _BLOCK_SCHEMA)

    def _split(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in _iter_nodes(batches):
            for descendant in node.descendants(LEVELS_PER_STAGE, self.seed):
                yield pa.record_batch(
                    {
                        "first": [descendant.first],
                        "end": [descendant.end],
                        "quotas": [descendant.quotas.ravel()],
                    }
                )

    def _draw(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(shard.blocks(self.block_words, self.seed))
            for shard in _iter_nodes(batches)
        )

    def _pieces(self, rows: DataFrame, blocks: DataFrame) -> DataFrame:
        """Return the segment of each document that overlaps each sampled block."""
        block_ids = sequence(
            expr(f"start div {self.block_words}"),
            expr(f"(end - 1) div {self.block_words}"),
        )
        exploded_df = rows.where(col("size") > 0).withColumn(
            "block", explode(block_ids)
        )
        block_start = col("block") * self.block_words
        start = greatest("start", block_start)
        end = least("end", block_start + col("words"))
        segment_columns = {
            "offset": start - block_start,
            "first_word": start - col("start"),
            "n_words": end - start,
        }
        return (
            exploded_df.join(blocks, ["stream", "block"])
            .where(end > start)
            .withColumns(segment_columns)
            .select(*_ROW_KEY, *_SEGMENT_COLUMNS)
        )


@dataclass(frozen=True)
class Mix:
    """A mixing plan that maps document segments to shard positions."""

    mixer: Mixer
    docs: DataFrame
    rows: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def report(self) -> DataFrame:
        """Return each document's ``size``, ``source_size``, ``target`` and words sampled (``taken``), including repeats."""
        sampled_words_df = self.pieces.groupBy(_ROW_KEY).agg(
            F.sum("n_words").alias("taken")
        )
        report_df = lookup(
            self.rows.join(sampled_words_df, _ROW_KEY, "left").fillna(0, "taken"),
            self.sources,
            "stream",
        )
        return report_df.select("doc_id", "size", "source_size", "target", "taken")

    def shards(self) -> DataFrame:
        """Return the mixed corpus: one row per document segment, with each shard sorted within one partition.

        A segment is ``n_words`` words of ``text`` starting at the document's ``first_word``. It begins
        ``offset`` words into the block at ``position`` of its ``shard``, and ``epoch`` counts its repeats.
        """
        candidates_df = BloomFilter.of(self.pieces, "lot").hits(
            self.mixer.keyed(self.docs), "lot"
        )
        segments_df = self.pieces.groupBy(_ROW_KEY).agg(
            collect_list(struct(*_SEGMENT_COLUMNS)).alias("pieces")
        )
        texts_df = (
            candidates_df.drop("stream")
            .dropDuplicates(_ROW_KEY)
            .join(segments_df, _ROW_KEY)
        )
        schema = ", ".join(
            [
                "doc_id long, text string, source string",
                *(f"{name} long" for name in _SEGMENT_COLUMNS),
            ]
        )
        partitioned_df = texts_df.mapInArrow(_extract_segments, schema).repartition(
            get_parallelism(texts_df.sparkSession), "shard"
        )
        return partitioned_df.sortWithinPartitions(
            "shard", "position", "source", "offset"
        )


def _with_stream_offsets(sizes_df: DataFrame) -> DataFrame:
    """Add each document's ``start`` and ``end`` in its stream. Cumulative sums run per section to avoid source skew."""
    sectioned_df = sizes_df.withColumn("section", shiftright("lot", 64 - _SECTION_BITS))
    section_sizes_df = sectioned_df.groupBy("stream", "section").agg(
        F.sum("size").alias("size")
    )
    section_offset = F.sum("size").over(
        Window.partitionBy("stream").orderBy("section")
    ) - col("size")
    joined_df = sectioned_df.join(
        section_sizes_df.select("stream", "section", section_offset.alias("before")),
        ["stream", "section"],
    )
    end = col("before") + F.sum("size").over(
        Window.partitionBy("stream", "section").orderBy(*_ROW_KEY)
    )
    return joined_df.select(*sizes_df.columns, end.alias("end")).withColumn(
        "start", col("end") - col("size")
    )


def _iter_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[Node]:
    for batch in batches:
        for first, end, quotas in zip(batch["first"], batch["end"], batch["quotas"]):
            yield Node(
                first.as_py(),
                end.as_py(),
                quotas.values.to_numpy().reshape(-1, len(QUOTA_FIELDS)),
            )


def _count_words(texts: pa.Array) -> pa.Array:
    chunks = iter_chunks([pa.record_batch({"text": texts})])
    return pa.array(
        np.concatenate([Words.of(chunk["text"]).counts for chunk in chunks])
    )


def _extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Words.of(chunk["text"])
        segments = pa.RecordBatch.from_struct_array(chunk["pieces"].flatten())
        doc_indices = np.repeat(
            np.arange(len(chunk)), chunk["pieces"].value_lengths().to_numpy()
        )
        first_word_indices = (
            words.offsets[doc_indices] + segments["first_word"].to_numpy()
        )
        # Keep whitespace with the preceding word so a document's segments concatenate to its exact text.
        byte_offsets = np.append(
            np.where(words.opening, words.text_starts[words.owners], words.starts),
            len(words.data),
        )
        end_offsets = np.minimum(
            byte_offsets[first_word_indices + segments["n_words"].to_numpy()],
            words.text_starts[doc_indices + 1] - 1,
        )
        columns = [
            chunk["doc_id"].take(doc_indices),
            words.slices(byte_offsets[first_word_indices], end_offsets),
            chunk["source"].take(doc_indices),
        ]
        yield pa.record_batch(
            [*columns, *segments.columns],
            ["doc_id", "text", "source", *_SEGMENT_COLUMNS],
        )
