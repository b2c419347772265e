"""Exact top-k maximum inner product search (MIPS) between query vectors (*seekers*) and candidates (*offers*).

An inner product is bounded by the product of the two norms. Offers are therefore scanned in
descending norm order, and a seeker stops early once the next offer's bound cannot beat its current
k-th best score (Teflioudi, Gemulla and Mykytiuk, 2015). Each task scores a bounded tile of seekers
against a bounded block of offers. If nothing can be pruned, all pairs are scored with the same tiling.
"""

import math
import sys
from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    inline,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    sort_array,
    sqrt,
)

from tillstream.operators.joins import lookup
from tillstream.operators.ranking import with_global_row_number
from tillstream.session import materialize, get_parallelism, workspace

OFFERS_PER_BLOCK, SEEKERS_PER_TILE = 8192, 32768
_OFFERS_AT_ONCE, _SEEKERS_AT_ONCE = 256, 1024
# Factor by which the total number of scanned offer blocks grows with each pass.
_GROWTH_FACTOR = 8
# Rounding to float32 can push a score slightly above its upper bound.
_TOLERANCE_FACTOR = 1 + 1e-6
_MATCHES_TYPE = "array<struct<score: float, offer: int>>"

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def get_top_inner_products(
    seekers: DataFrame, offers: DataFrame, exclusions: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` (``score``, ``offer``) rows for each ``seeker``, or all of them if fewer exist.

    Both inputs need a unique int ``id`` and ``features`` of the same dimension. The (``seeker``,
    ``offer``) pairs in ``exclusions`` are skipped. Scores are exact up to float32 rounding. Ties go
    to the highest offer id, except that the search does not continue just to break a tie at zero.
    """
    if count < 1:
        raise ValueError(f"the number of offers must be at least 1, got {count}")
    kth_score = coalesce(get("best", count - 1)["score"], lit(-math.inf).cast("float"))
    with workspace(seekers.sparkSession) as store:
        ranked = with_global_row_number(
            store(_with_norm(offers, "offer")),
            [-col("length"), bitwise_not("offer")],
            "rank",
        )
        blocks = store(
            ranked.withColumn(
                "block", ((col("rank") - 1) / OFFERS_PER_BLOCK).cast("int")
            )
        )
        max_norms = dict(blocks.groupBy("block").agg(F.max("length")).collect())
        exclusions = lookup(
            exclusions, blocks.select("offer", "block"), "offer", "inner"
        )
        exclusions = store(
            exclusions.groupBy("seeker", "block").agg(
                collect_set("offer").alias("barred")
            )
        )

        pending = _with_norm(seekers, "seeker").withColumn(
            "best", array().cast(_MATCHES_TYPE)
        )
        pending, completed, start_block = pending.withColumn("floor", kth_score), [], 0
        while start_block in max_norms and (pending_count := pending.count()):
            end_block = min(len(max_norms), max(1, start_block * _GROWTH_FACTOR))
            pass_norms = {
                block: max_norms[block] for block in range(start_block, end_block)
            }
            joined = pending.join(
                _search(pending, pending_count, blocks, pass_norms, exclusions, count),
                "seeker",
            )
            top_matches = F.slice(
                sort_array(concat("best", "found"), asc=False), 1, count
            )
            merged = store(
                joined.withColumn("best", top_matches)
                .withColumn("floor", kth_score)
                .drop("found")
            )
            can_improve = _may_exceed_threshold(lit(max_norms.get(end_block, 0.0)))
            completed.append(merged.where(~can_improve))
            pending, start_block = merged.where(can_improve), end_block
        return materialize(
            reduce(DataFrame.unionByName, completed, pending).select(
                "seeker", inline("best")
            )
        )


def _with_norm(vectors: DataFrame, name: str) -> DataFrame:
    squared_norm = aggregate(
        col("features").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    return vectors.select(
        col("id").alias(name), "features", sqrt(squared_norm).alias("length")
    )


def _may_exceed_threshold(offer_norm: Column) -> Column:
    return col("length") * offer_norm * _TOLERANCE_FACTOR > col("floor")


def _search(
    seekers: DataFrame,
    seeker_count: int,
    blocks: DataFrame,
    max_norms: Mapping[int, float],
    exclusions: DataFrame,
    count: int,
) -> DataFrame:
    """Return each seeker's matches (``found``) from the blocks in ``max_norms`` that could beat its threshold."""
    spark = seekers.sparkSession
    group_keys = ["block", "tile"]
    num_tiles = math.ceil(
        max(
            seeker_count / SEEKERS_PER_TILE,
            spark.sparkContext.defaultParallelism / len(max_norms),
        )
    )
    norm_map = map_from_arrays(lit(list(max_norms)), lit(list(max_norms.values())))
    probes = seekers.drop("best").select(
        "*", explode(norm_map).alias("block", "longest")
    )
    probes = probes.where(_may_exceed_threshold(col("longest"))).join(
        exclusions, ["seeker", "block"], "left"
    )
    tiled_seekers = probes.withColumn("tile", pmod(F.hash("seeker"), num_tiles))
    replicated_offers = blocks.where(
        col("block").between(min(max_norms), max(max_norms))
    )
    replicated_offers = replicated_offers.withColumn(
        "tile", explode(sequence(lit(0), lit(num_tiles - 1)))
    )
    # An explicit partition count stops AQE from coalescing the groups, which are small but compute-heavy.
    tiled_seekers, replicated_offers = (
        df.repartition(get_parallelism(spark), *group_keys).groupBy(*group_keys)
        for df in (tiled_seekers, replicated_offers)
    )
    matches = tiled_seekers.cogroup(replicated_offers).applyInArrow(
        lambda tile, block: _search_block(tile, block, count),
        f"seeker int, found {_MATCHES_TYPE}",
    )
    return matches.groupBy("seeker").agg(flatten(collect_list("found")).alias("found"))


def _search_block(tile: pa.Table, block: pa.Table, count: int) -> pa.Table:
    """Return each seeker's top ``count`` offers in one block that meet its score threshold (``floor``)."""
    block = block.sort_by("rank").combine_chunks().to_batches()[0]
    offer_ids, positions, codes = np.unique(
        block["offer"].to_numpy(), return_index=True, return_inverse=True
    )
    offers = _to_feature_matrix(block)
    norm_bounds = block["length"].to_numpy() * _TOLERANCE_FACTOR
    results = [np.empty((0, count), np.int64)]
    for batch in (
        tile.combine_chunks().to_batches(_SEEKERS_AT_ONCE) if tile.num_rows else ()
    ):
        seekers = _to_feature_matrix(batch)
        norms = batch["length"].to_numpy()
        is_excluded = np.zeros((len(seekers), len(offers)), bool)
        excluded_positions = positions[
            np.searchsorted(offer_ids, batch["barred"].flatten().to_numpy())
        ]
        is_excluded[
            batch["barred"].value_parent_indices().to_numpy(), excluded_positions
        ] = True
        # Code 0 marks a top-k slot not yet filled by an offer from this block.
        top_keys = _pack_sort_keys(
            batch["floor"].to_numpy()[:, None], np.zeros(count, np.int64)
        )
        for start in range(0, len(offers), _OFFERS_AT_ONCE):
            active = np.flatnonzero(
                norms * norm_bounds[start] > _unpack_sort_keys(top_keys[:, 0])[0]
            )
            if not len(active):
                break
            offer_slice = slice(start, start + _OFFERS_AT_ONCE)
            keys = _pack_sort_keys(
                _scores(seekers[active], offers[offer_slice]), codes[offer_slice] + 1
            )
            keys[is_excluded[active, offer_slice]] = np.iinfo(np.int64).min
            top_keys[active] = np.partition(
                np.hstack([top_keys[active], keys]), -count
            )[:, -count:]
        top_codes = _unpack_sort_keys(top_keys)[1]
        results.append(
            _pack_sort_keys(
                _compute_als_scores(seekers, offers[positions[top_codes - 1]]),
                top_codes,
            )
        )

    scores, top_codes = _unpack_sort_keys(np.vstack(results))
    is_filled = top_codes > 0
    matches = pa.StructArray.from_arrays(
        [scores[is_filled], offer_ids[top_codes[is_filled] - 1]], ["score", "offer"]
    )
    offsets = np.append(0, is_filled.sum(axis=1).cumsum()).astype(np.int32)
    return pa.table(
        {"seeker": tile["seeker"], "found": pa.ListArray.from_arrays(offsets, matches)}
    )


def _to_feature_matrix(rows: pa.RecordBatch) -> np.ndarray:
    return (
        rows["features"].flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)
    )


def _scores(seekers: np.ndarray, offers: np.ndarray) -> np.ndarray:
    """Compute inner products, rounding to float32 last so equal vectors tie regardless of summation order."""
    return (seekers @ offers.T).astype(np.float32)


def _compute_als_scores(seekers: np.ndarray, top_offers: np.ndarray) -> np.ndarray:
    """Rescore each seeker's top offers with four float32 accumulators, matching ALS rounding on 128-bit SIMD."""
    partial_sums = np.zeros((4, *top_offers.shape[:2]), np.float32)
    for dim in range(seekers.shape[1]):
        partial_sums[dim % len(partial_sums)] += (
            seekers[:, None, dim] * top_offers[:, :, dim]
        )
    return sum(partial_sums)


def _pack_sort_keys(scores: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Pack scores and codes into int64 keys that sort by score, then by code."""
    magnitudes = np.abs(scores).view(np.int32)
    return np.where(scores < 0, -magnitudes, magnitudes).astype(np.int64) << 32 | codes


def _unpack_sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    magnitudes = np.abs(keys >> 32).astype(np.int32).view(np.float32)
    return np.where(keys < 0, -magnitudes, magnitudes), keys & 0xFFFFFFFF
