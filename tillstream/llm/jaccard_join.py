"""An exact Jaccard self-join on word shingles, using R-trees of count vectors.

1. Encode each document as a point: its shingle counts per hash bucket. Documents with identical
   shingle sets are deduplicated to one representative.
2. Assign points to *blocks* by prefix filtering. Similar sets must share one of their first, rarest
   shingles (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008), so there
   is a block per prefix shingle and size class. Blocks with identical members are deduplicated.
3. Partition blocks into *cells* of bounded size. Each cell's R-tree finds the candidate pairs whose
   overlap upper bound (the sum of coordinate-wise minima) can meet the threshold.
4. Verify the candidate pairs against their shingle sets.

Texts are never shuffled, and shingle sets are shuffled only for candidate pairs.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillstream.llm.bloom import BloomFilter, exclude_doc_ids
from tillstream.llm.components import find_connected_components
from tillstream.llm.corpus import select_texts
from tillstream.llm.rtree import CountTree
from tillstream.llm.shingles import build_frequency_table, build_shingle_sets
from tillstream.llm.words import (
    iter_chunks,
    list_array,
    counts_to_offsets,
    concat_ranges,
    find_run_boundaries,
)
from tillstream.operators.joins import lookup
from tillstream.session import (
    Materializer,
    configured,
    materialize,
    get_parallelism,
    workspace,
)

_POINT_SCHEMA = "doc_id long, size long, digest binary, point binary, prefix array<long>, leading long"
_SEARCH_RESULT_SCHEMA = "block long, doc_id long, point binary, partners array<struct<target: long, bound: double>>"
# With more shingles per hash bucket than this, unrelated sets would have similar counts.
_SHINGLES_PER_GROUP = 4
# Switch to exhaustive search once there are at most this many unresolved pairs per block member.
_OPEN_PAIRS_PER_MEMBER = 4
# Every step is materialized as a table, so its shuffle files can be deleted immediately.
_SPARK_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    ``dimensions`` is the minimum number of hash buckets, which is doubled as needed for long texts,
    and ``tile`` is half the number of points in a cell. Neither changes the result.

    Texts are never truncated, and the threshold is inclusive.
    Null or wordless texts have an empty shingle set and match nothing; rows with a null id also match
    nothing. Rows that share an id are treated as one node. Empty input produces no rows.
    """

    threshold: float = 0.8
    width: int = 5
    dimensions: int = 256
    tile: int = 256

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.dimensions, self.tile) < 1
        ):
            raise ValueError(
                f"the threshold must be in (0, 1] and the sizes positive, got {self}"
            )

    def groups(self, docs_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id connected to it.

        A near-duplicate cluster has quadratically many edges but needs only a few to be connected.
        While many pairs are unresolved, only each document's best candidates are verified. A final
        exhaustive pass checks every pair that still spans two components, so no connection is lost.
        """
        docs_df = select_texts(docs_df)
        with configured(docs_df.sparkSession, _SPARK_CONF), workspace(
            docs_df.sparkSession
        ) as store:
            representatives_df, members_df = self._routed(docs_df, store)
            components_df = representatives_df.select(
                "doc_id", col("doc_id").alias("component_id")
            ).limit(0)
            pair_budget, prev_unresolved_pairs, exhaustive = (
                _OPEN_PAIRS_PER_MEMBER * members_df.count(),
                float("inf"),
                False,
            )
            while not exhaustive:
                labelled_df = lookup(members_df, components_df, "doc_id").withColumn(
                    "label", coalesce("component_id", "doc_id")
                )
                blocks_df = store(_find_unresolved_blocks(labelled_df))
                unresolved_pairs = blocks_df.agg(
                    F.sum(col("outsiders").cast("double") * col("members"))
                ).first()[0]
                if not unresolved_pairs:
                    break
                exhaustive, prev_unresolved_pairs = (
                    unresolved_pairs <= pair_budget
                    or 2 * unresolved_pairs > prev_unresolved_pairs,
                    unresolved_pairs,
                )
                members_df = store(self._searched(labelled_df, blocks_df, exhaustive))
                edges_df = self._verified(
                    docs_df, _get_candidate_pairs(members_df, exhaustive), store
                )
                if not edges_df.isEmpty():
                    components_df = store(
                        find_connected_components(
                            edges_df.select("source", "target").union(components_df)
                        )
                    )

            clustered_df = lookup(
                representatives_df,
                components_df.withColumnRenamed("doc_id", "representative"),
                "representative",
            )
            component_id = coalesce("component_id", "representative").alias(
                "component_id"
            )
            return materialize(
                clustered_df.select("doc_id", "n_shingles", component_id)
            )

    def links(self, docs_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matches between distinct shingle sets, and the document-to-representative mapping.

        The first DataFrame has ``source``, ``target`` and ``similarity`` for pairs of representatives.
        The second has each row's ``doc_id``, ``n_shingles`` and ``representative``.
        """
        docs_df = select_texts(docs_df)
        with configured(docs_df.sparkSession, _SPARK_CONF), workspace(
            docs_df.sparkSession
        ) as store:
            representatives_df, members_df = self._routed(docs_df, store)
            labelled_df = members_df.withColumn("label", col("doc_id"))
            search_results_df = self._searched(
                labelled_df,
                store(_find_unresolved_blocks(labelled_df)),
                exhaustive=True,
            )
            return self._verified(
                docs_df,
                _get_candidate_pairs(search_results_df, exhaustive=True),
                materialize,
            ), materialize(representatives_df)

    def keep_one(self, docs_df: DataFrame) -> DataFrame:
        """Deduplicate documents, keeping the smallest id in each component and preserving all columns."""
        return exclude_doc_ids(
            docs_df, self.groups(docs_df).where(col("doc_id") != col("component_id"))
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _routed(
        self, docs_df: DataFrame, store: Materializer
    ) -> tuple[DataFrame, DataFrame]:
        """Return each row's ``representative``, and the members of each ``block`` with their ``point``."""
        frequency_broadcast = docs_df.sparkSession.sparkContext.broadcast(
            build_frequency_table(docs_df, self.width)
        )
        with workspace(docs_df.sparkSession) as store_temp:
            points_df = store_temp(
                docs_df.mapInArrow(
                    partial(self._points, frequency_broadcast), _POINT_SCHEMA
                )
            )
            frequency_broadcast.unpersist()
            representatives_df = store(_with_representatives(points_df))
            entries_df = store_temp(
                self._entries(points_df, representatives_df, store_temp)
            )
            members_df = lookup(
                entries_df.drop("leads"),
                _distinct_blocks(entries_df),
                "block",
                "left_semi",
            )
            return representatives_df, store(
                lookup(
                    members_df,
                    points_df.where("size > 0").select("doc_id", "point"),
                    "doc_id",
                    "inner",
                )
            )

    def _points(
        self, frequency_broadcast: Broadcast, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        numerator, denominator = self._ratio.as_integer_ratio()
        for chunk in iter_chunks(batches):
            shingles, offsets = build_shingle_sets(
                chunk["text"], self.width, frequency_broadcast.value
            )
            sizes, shingle_sets = np.diff(offsets), np.split(shingles, offsets[1:-1])
            # Every match shares a prefix shingle; one of equal or larger size shares one of the first ``leading``.
            prefix_lengths = np.minimum(
                sizes * (denominator - numerator) // denominator + 1, sizes
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "size": sizes,
                    "digest": [
                        hashlib.sha256(shingle_set).digest()[:16]
                        for shingle_set in shingle_sets
                    ],
                    "point": [self._point(shingle_set) for shingle_set in shingle_sets],
                    "prefix": list_array(
                        counts_to_offsets(prefix_lengths),
                        shingles[concat_ranges(offsets[:-1], prefix_lengths)].view(
                            np.int64
                        ),
                    ),
                    "leading": sizes
                    * (denominator - numerator)
                    // (denominator + numerator)
                    + 1,
                }
            )

    def _point(self, shingles: np.ndarray) -> bytes:
        """Serialize a set's counts per hash bucket, with a one-byte header giving the bytes per count."""
        num_buckets = (
            self.dimensions
            << (len(shingles) // (_SHINGLES_PER_GROUP * self.dimensions)).bit_length()
        )
        counts = np.bincount(
            (shingles >> np.uint64(24)).astype(np.uint32) % num_buckets,
            minlength=num_buckets,
        )
        counts = counts.astype(np.min_scalar_type(counts.max()))
        return bytes([counts.itemsize]) + counts.tobytes()

    def _entries(
        self, points_df: DataFrame, representatives_df: DataFrame, store: Materializer
    ) -> DataFrame:
        """Return a row per representative and potentially shared ``block``, with a ``leads`` flag.

        Similar sets are at most one size class apart. They share a block in the smaller set's class, where it has ``leads`` set.
        """
        postings_df = points_df.select(
            "doc_id", "size", "leading", posexplode("prefix").alias("place", "shingle")
        )
        shared_df = BloomFilter.of_repeats(postings_df, "shingle", store).hits(
            postings_df, "shingle"
        )
        shared_df = lookup(
            shared_df,
            representatives_df.where(col("doc_id") == col("representative")),
            "doc_id",
            "left_semi",
        )
        size_class = floor(log(1.001 / self.threshold, "size")) - col("below")
        in_index_prefix = (col("below") == 0) & (col("place") < col("leading"))
        entries_df = shared_df.withColumn("below", explode(lit([0, 1])))
        return entries_df.select(
            xxhash64("shingle", size_class).alias("block"),
            "doc_id",
            in_index_prefix.alias("leads"),
        )

    def _searched(
        self, members_df: DataFrame, blocks_df: DataFrame, exhaustive: bool
    ) -> DataFrame:
        """Return members with their differently labelled R-tree candidates as ``partners``.

        Only the best candidates are kept unless ``exhaustive`` is set. A member that was compared
        against its entire block and has no candidates is dropped from that block.
        """
        assigned_df = lookup(members_df, blocks_df, "block", "inner").withColumn(
            "cell", self._cells(exhaustive)
        )
        # Use a fixed partition count because cells are small in bytes but expensive to process.
        partitioned_df = assigned_df.repartition(
            get_parallelism(members_df.sparkSession), "block", "cell"
        )
        cells_df = partitioned_df.groupBy("block", "cell").agg(
            collect_list(struct("block", "doc_id", "point", "label")).alias("members"),
            bool_and((col("members") <= self.tile) | lit(exhaustive)).alias("final"),
        )
        return cells_df.select("members", "final").mapInArrow(
            partial(self._search_cells, exhaustive), _SEARCH_RESULT_SCHEMA
        )

    def _cells(self, exhaustive: bool) -> Column:
        """Assign each member one cell by hash or, if ``exhaustive``, one per tile pair that includes it.

        Tile pairs containing only the block's most common label are skipped.
        """

        def count_tiles(num_points: Column) -> Column:
            return ceil(num_points / self.tile)

        member_hash = xxhash64("block", "outsiders", "doc_id")
        if not exhaustive:
            return pmod(member_hash, count_tiles(col("members")))
        minority_tiles = count_tiles(col("outsiders"))
        main_tiles = count_tiles(col("members") - col("outsiders"))
        is_minority = col("label") != col("main_label")
        tile_id = when(is_minority, pmod(member_hash, minority_tiles)).otherwise(
            minority_tiles + pmod(member_hash, main_tiles)
        )
        other_tile_ids = array_remove(
            sequence(
                lit(0),
                when(is_minority, minority_tiles + main_tiles).otherwise(minority_tiles)
                - 1,
            ),
            tile_id,
        )
        cell_ids = transform(
            other_tile_ids,
            lambda other: least(tile_id, other) * (minority_tiles + main_tiles)
            + greatest(tile_id, other),
        )
        return explode(cell_ids)

    def _search_cells(
        self, exhaustive: bool, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Batch small cells together so that each output batch covers about one tile of points.
            boundaries = find_run_boundaries(
                counts_to_offsets(batch["members"].value_lengths().to_numpy())[:-1]
                // self.tile
            )
            yield from (
                self._search(batch[start:end], exhaustive)
                for start, end in pairwise(boundaries)
            )

    def _search(self, cells: pa.RecordBatch, exhaustive: bool) -> pa.RecordBatch:
        members = pa.RecordBatch.from_struct_array(cells["members"].flatten())
        ids = members["doc_id"].to_numpy()
        labels = members["label"].to_numpy()
        points = members["point"].to_pylist()
        cell_sizes = cells["members"].value_lengths().to_numpy()
        candidates = []
        for start, end in pairwise(counts_to_offsets(cell_sizes)):
            left, right, bounds = CountTree(
                _coarsen_coordinates(points[start:end]), labels[start:end]
            ).candidates(self._ratio)
            candidates.append((start + left, start + right, bounds))
        left, right, bounds = map(np.concatenate, zip(*candidates))
        if not exhaustive:
            left, right, bounds = _select_best_candidates(ids, left, right, bounds)

        order = np.argsort(left)
        counts = np.bincount(left, minlength=len(ids))
        partners = pa.StructArray.from_arrays(
            [ids[right[order]], bounds[order]], ["target", "bound"]
        )
        results = members.drop_columns("label").append_column(
            "partners", list_array(counts_to_offsets(counts), partners)
        )
        return results.filter(
            (counts > 0)
            | ~np.repeat(cells["final"].to_numpy(zero_copy_only=False), cell_sizes)
        )

    def _verified(
        self, docs_df: DataFrame, candidates_df: DataFrame, store: Materializer
    ) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with their exact ``similarity``."""
        pairs_df = store(candidates_df)
        if pairs_df.isEmpty():
            return pairs_df.withColumn("similarity", lit(1.0))
        doc_id_filter = BloomFilter.of(
            pairs_df.select(explode(array("source", "target")).alias("doc_id")),
            "doc_id",
        )
        with workspace(docs_df.sparkSession) as store_temp:
            shingle_sets_df = store_temp(
                doc_id_filter.hits(docs_df, "doc_id").mapInArrow(
                    self._sets, "doc_id long, shingles binary"
                )
            )
            for join_key in ("source", "target"):
                pairs_df = lookup(
                    pairs_df,
                    shingle_sets_df.toDF(join_key, f"{join_key}_set"),
                    join_key,
                    "inner",
                )
            return store(
                pairs_df.mapInArrow(
                    self._similar, "source long, target long, similarity double"
                )
            )

    def _sets(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles, offsets = build_shingle_sets(chunk["text"], self.width)
            serialized_sets = [
                shingle_set.tobytes()
                for shingle_set in np.split(shingles, offsets[1:-1])
            ]
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "shingles": serialized_sets}
            )

    def _similar(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numerator, denominator = self._ratio.as_integer_ratio()
        for batch in batches:
            sizes = [
                _intersection_and_union_sizes(*set_pair)
                for set_pair in zip(batch["source_set"], batch["target_set"])
            ]
            intersection, union = np.array(sizes, np.int64).reshape(-1, 2).T
            scored = batch.select(["source", "target"]).append_column(
                "similarity", pa.array(intersection / union)
            )
            yield scored.filter(intersection * denominator >= union * numerator)


def _with_representatives(points_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``representative``, the smallest id with the same set."""
    is_matchable = col("doc_id").isNotNull() & (col("size") > 0)
    digests_df = points_df.select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(is_matchable, col("digest")).alias("set"),
    )
    min_ids_df = digests_df.groupBy("set").agg(F.min("doc_id").alias("first"))
    representative = coalesce("first", "doc_id").alias("representative")
    return lookup(digests_df, min_ids_df, "set").select(
        "doc_id", "n_shingles", representative
    )


def _distinct_blocks(entries_df: DataFrame) -> DataFrame:
    """Deduplicate blocks by membership, keeping only those that could contain a match."""
    member_hashes = (
        xxhash64(lit(seed), "doc_id").cast("decimal(20, 0)") for seed in range(2)
    )
    checksums = [
        F.sum(member_hash).alias(f"lane{index}")
        for index, member_hash in enumerate(member_hashes)
    ]
    blocks_df = entries_df.groupBy("block").agg(
        count("*").alias("members"), bool_or("leads").alias("led"), *checksums
    )
    candidate_blocks_df = blocks_df.where((col("members") > 1) & col("led"))
    return (
        candidate_blocks_df.groupBy("members", "lane0", "lane1")
        .agg(F.min("block").alias("block"))
        .select("block")
    )


def _find_unresolved_blocks(members_df: DataFrame) -> DataFrame:
    """Return the blocks that contain more than one label.

    ``members`` is the block size, ``main_label`` its most common label, and ``outsiders`` the
    number of members with any other label.
    """
    label_counts_df = members_df.groupBy("block", "label").count()
    most_common = F.max(struct("count", "label")).alias("main")
    blocks_df = label_counts_df.groupBy("block").agg(
        F.sum("count").alias("members"), most_common
    )
    minority_count = (col("members") - col("main.count")).alias("outsiders")
    return blocks_df.select(
        "block", "members", col("main.label").alias("main_label"), minority_count
    ).where("outsiders > 0")


def _coarsen_coordinates(points: list[bytes]) -> np.ndarray:
    """Decode points and reduce them to the smallest bucket count among them by summing finer buckets."""
    vectors = [np.frombuffer(point, f"u{point[0]}", offset=1) for point in points]
    num_buckets = min(map(len, vectors))
    coarsened = np.stack(
        [
            (
                vector
                if len(vector) == num_buckets
                else vector.reshape(-1, num_buckets).sum(axis=0)
            )
            for vector in vectors
        ]
    )
    return coarsened.astype(np.min_scalar_type(coarsened.max()))


def _select_best_candidates(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """For each point, keep the highest-bound candidate among smaller ids and the highest among larger ids."""
    left, right, bounds = (
        np.concatenate([left, right]),
        np.concatenate([right, left]),
        np.tile(bounds, 2),
    )
    group_keys = 2 * left + (ids[right] < ids[left])
    order = np.lexsort((ids[right], -bounds, group_keys))
    best = order[find_run_boundaries(group_keys[order])[:-1]]
    return left[best], right[best], bounds[best]


def _get_candidate_pairs(search_results_df: DataFrame, exhaustive: bool) -> DataFrame:
    """Return the distinct pairs to verify: all if ``exhaustive``, otherwise each document's best across cells."""
    id_columns = ("source", "target")
    pairs_df = search_results_df.select(
        col("doc_id").alias("source"), inline("partners")
    )
    if not exhaustive:
        best_target = min_by("target", struct(-col("bound"), "target")).alias("target")
        pairs_df = pairs_df.groupBy("source", col("target") < col("source")).agg(
            best_target
        )
    return pairs_df.select(
        least(*id_columns).alias("source"), greatest(*id_columns).alias("target")
    ).distinct()


def _intersection_and_union_sizes(left: pa.Scalar, right: pa.Scalar) -> tuple[int, int]:
    merged = np.sort(np.frombuffer(left.as_py() + right.as_py(), np.uint64))
    intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
    return intersection_size, len(merged) - intersection_size
