"""Exact top-k item co-occurrence that scales even when one basket contains most of the catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    call_function,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillstream.operators.joins import salted_join, lookup
from tillstream.operators.ranking import top_k_per_key
from tillstream.operators.sequences import Sequences
from tillstream.session import materialize

PAIRS_PER_MEMBER = 16
# Maximum number of items collected into a single row.
MAX_ARRAY_SIZE = 512
# Number of highest-degree items taken from each large basket as seed candidates, per requested partner.
_SEEDS_PER_RANK = 4
# Above this many baskets, an item's 64-bit signature is too saturated to prune effectively.
_SIGNATURE_DEGREE_THRESHOLD = 32
_PAIR_KEY = ["item", "partner"]


def count_pairs(members: DataFrame) -> DataFrame:
    """Count the baskets shared by each ``item`` and ``partner``. Use only on baskets known to be small."""
    baskets = members.groupBy("basket").agg(collect_list("item").alias("items"))
    pairs = baskets.withColumn("item", explode("items")).select(
        "item", explode("items").alias("partner")
    )
    return _count_by_pair(pairs.where(col("item") != col("partner")))


def get_top_cooccurring_items(
    members: DataFrame, k: int, pairs_per_member: int = PAIRS_PER_MEMBER
) -> DataFrame:
    """Return each item's top ``k`` partners by shared basket count, breaking ties by lowest partner id.

    ``members`` must be unique on (``basket``, ``item``). The smallest baskets are exploded into pairs,
    up to a budget of ``pairs_per_member`` pairs per row. The rest are counted exactly by
    :class:`_LargeBasketCounter`, so the budget never affects the result.
    """
    basket_sizes = (
        members.groupBy("basket").agg(count("*").alias("size")).where(col("size") > 1)
    )
    sized_members = materialize(lookup(members, basket_sizes, "basket", "inner"))
    size_cutoff = _find_basket_size_cutoff(sized_members, pairs_per_member)
    if size_cutoff is None:
        return _get_top_k_pairs(count_pairs(sized_members), k)
    is_large = col("size") >= size_cutoff
    return _get_top_k_pairs(
        _LargeBasketCounter(sized_members.where(is_large), k).added_to(
            count_pairs(sized_members.where(~is_large))
        ),
        k,
    )


def _find_basket_size_cutoff(
    sized_members: DataFrame, pairs_per_member: int
) -> int | None:
    """Return the smallest basket size too large to explode into pairs, or None if all baskets fit."""
    histogram = sorted(
        sized_members.groupBy(least("size", lit(MAX_ARRAY_SIZE + 1))).count().collect()
    )
    budget = pairs_per_member * sum(member_count for _, member_count in histogram)
    for size, member_count in histogram:
        budget -= (size - 1) * member_count
        if budget < 0 or size > MAX_ARRAY_SIZE:
            return size
    return None


class _LargeBasketCounter:
    """Counts co-occurrences in large baskets, pruning pairs that cannot reach an item's top k.

    - Items in exactly the same large baskets form an equivalence class (``kind``). The search runs
      once per class, for its first item, and only its lowest ``k + 1`` items are eligible as partners.
    - Seed candidates from each basket give each item a threshold (``bar``): the count of its
      lowest-ranked result so far.
    - An item's ``degree`` is its number of large baskets, and its ``signature`` is a hashed bitmap of
      them. Together they bound the overlap of two items, so pairs below the threshold are pruned.
    - Prefix filtering: a partner that meets a threshold of ``n`` must share a basket outside the item's
      ``n - 1`` largest. Those baskets are only probed for candidates found elsewhere.
    """

    def __init__(self, members: DataFrame, k: int):
        self.members, self.k = members, k
        # Keep one extra result, since an item may match itself.
        self.keep = k + 1
        # 128-bit hash of the item's basket set, computed without collecting the set.
        basket_set_hash = struct(
            *(
                bit_xor(xxhash64(lit(half), "basket")).alias(f"half{half}")
                for half in (1, 2)
            )
        )
        signature = bit_or(
            call_function("shiftleft", lit(1).cast("long"), pmod(F.hash("basket"), 64))
        )
        sketch = struct(count("*").alias("degree"), signature.alias("signature"))
        self.profiles = materialize(
            members.groupBy("item").agg(
                basket_set_hash.alias("kind"), sketch.alias("outline")
            )
        )
        lowest_per_class = top_k_per_key(self.profiles, ["kind"], ["item"], self.keep)
        self.eligible = materialize(
            lookup(members, lowest_per_class.drop("kind"), "item", "inner")
        )

    def added_to(self, pair_counts: DataFrame) -> DataFrame:
        """Add large-basket counts to the small-basket ``pair_counts`` for pairs that could reach the top k.

        A pair missing from ``pair_counts`` can only qualify if it is in the top k on large baskets alone.
        """
        combined = pair_counts.unionByName(
            self._best_partners().withColumn("exact", lit(True)),
            allowMissingColumns=True,
        )
        known_counts = materialize(
            combined.groupBy(_PAIR_KEY).agg(
                F.sum("together").alias("together"), F.max("exact").alias("exact")
            )
        )
        with_sketches = lookup(
            known_counts.where(col("exact").isNull()), self.profiles, "item", "inner"
        )
        with_sketches = lookup(
            with_sketches,
            _rename_to_partner_columns(self.profiles.drop("kind")),
            "partner",
            "inner",
        )
        with_thresholds = lookup(
            with_sketches,
            _get_rank_thresholds(_get_top_k_pairs(known_counts, self.k), self.k),
            "item",
        )
        candidates = materialize(
            with_thresholds.where(
                _meets_threshold(col("together") + _overlap_upper_bound())
            ).select(_PAIR_KEY)
        )
        return _merge_pair_counts(
            known_counts.drop("exact"), self._shared(candidates, self.members)
        )

    def _best_partners(self) -> DataFrame:
        """Return each item's top partners with exact counts, considering only large baskets."""
        representatives = self.eligible.where(col("place") == 1).drop("place")
        partners = _rename_to_partner_columns(
            self.eligible.select("basket", "item", "outline")
        )
        seed_counts = materialize(
            _get_top_k_pairs(
                _count_by_pair(
                    lookup(representatives, self._seeds(partners), "basket", "inner")
                ),
                self.keep,
            )
        )
        exact_counts = self._search(
            lookup(
                representatives,
                _get_rank_thresholds(seed_counts, self.keep),
                "item",
                "inner",
            ),
            partners,
        )
        merged_counts = (
            seed_counts.drop("place")
            .unionByName(exact_counts)
            .groupBy(_PAIR_KEY)
            .agg(F.max("together").alias("together"))
        )
        per_class = lookup(
            _get_top_k_pairs(merged_counts, self.keep), self.profiles, "item"
        ).select("kind", "partner", "together")
        per_item = lookup(self.profiles, per_class, "kind", "inner")
        return per_item.where(col("item") != col("partner")).select(
            *_PAIR_KEY, "together"
        )

    def _seeds(self, partners: DataFrame) -> DataFrame:
        """Select each basket's highest-degree items, plus its lowest ids, which win ties at one shared basket."""
        degree_order = [desc("partner_outline.degree"), "partner"]
        highest_degree = top_k_per_key(
            partners, ["basket"], degree_order, _SEEDS_PER_RANK * self.keep
        )
        lowest_ids = top_k_per_key(partners, ["basket"], ["partner"], self.keep)
        return highest_degree.union(lowest_ids).select("basket", "partner").distinct()

    def _search(self, representatives: DataFrame, partners: DataFrame) -> DataFrame:
        """Return exact counts for a superset of the pairs that share multiple baskets and meet the threshold."""
        ranked = materialize(
            Sequences.of(representatives, ["item"], ["size", "basket"])
            .scan(totals={"rank": lit(1)})
            .rows
        )
        degree = col("outline.degree")
        suffix_length = greatest(
            when(degree <= _SIGNATURE_DEGREE_THRESHOLD, col("bar") - 1), lit(1)
        )
        in_prefix = col("rank") <= degree - suffix_length
        candidates = salted_join(ranked.where(in_prefix), partners, "basket")
        prefix_counts = materialize(
            _count_by_pair(
                candidates.where(
                    (_overlap_upper_bound() > 1)
                    & _meets_threshold(_overlap_upper_bound())
                )
            )
        )
        return _merge_pair_counts(
            prefix_counts,
            self._shared(prefix_counts.select(_PAIR_KEY), ranked.where(~in_prefix)),
        )

    def _shared(self, pairs: DataFrame, baskets: DataFrame) -> DataFrame:
        """For each pair, count the item's ``baskets`` that also contain the partner, omitting zero counts."""
        probes = salted_join(baskets.select("item", "basket"), pairs, "item")
        return _count_by_pair(
            lookup(
                probes,
                _rename_to_partner_columns(self.members),
                ["basket", "partner"],
                "left_semi",
            )
        )


def _overlap_upper_bound() -> Column:
    """Return an upper bound on shared baskets. Each bit set in only one signature implies an unshared basket."""

    def get_max_overlap(sketch: Column, other: Column) -> Column:
        return sketch["degree"] - bit_count(
            sketch["signature"].bitwiseAND(bitwise_not(other["signature"]))
        )

    item_sketch = col("outline")
    partner_sketch = col("partner_outline")
    return least(
        get_max_overlap(item_sketch, partner_sketch),
        get_max_overlap(partner_sketch, item_sketch),
    )


def _get_rank_thresholds(best: DataFrame, place: int) -> DataFrame:
    return (
        best.where(col("place") == place)
        .select(*_PAIR_KEY, "together")
        .toDF("item", "bar_partner", "bar")
    )


def _meets_threshold(pair_count: Column) -> Column:
    wins_tie = (col("partner") <= col("bar_partner")).cast("int")
    return col("bar").isNull() | (pair_count + wins_tie > col("bar"))


def _rename_to_partner_columns(items: DataFrame) -> DataFrame:
    return items.withColumnsRenamed({"item": "partner", "outline": "partner_outline"})


def _count_by_pair(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(_PAIR_KEY).agg(count("*").alias("together"))


def _merge_pair_counts(counts: DataFrame, other_counts: DataFrame) -> DataFrame:
    return (
        counts.unionByName(other_counts)
        .groupBy(_PAIR_KEY)
        .agg(F.sum("together").alias("together"))
    )


def _get_top_k_pairs(counts: DataFrame, k: int) -> DataFrame:
    return top_k_per_key(counts, ["item"], [desc("together"), "partner"], k)
