"""Audit the fixity of WARC collection replicas using Merkle trees.

Each replica is hashed into a tree: records roll up into offset ranges, then regions, archives,
archive buckets and a single root. Nodes are keyed by location rather than record index, so corruption
in one range does not affect other branches, and every node has bounded fan-out. The audit compares
roots and descends only into mismatched branches, so identical replicas cost one row each.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    forall,
    get,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from tillstream.llm.bloom import bloom_join
from tillstream.llm.warc import read_extents
from tillstream.session import materialize
from tillstream.sources import folders

BUCKETS = 4096
REGION_BYTES = 16 << 20
RANGE_BYTES = 64 << 10
# A node at depth k is keyed by the first k of these columns; records are the leaves.
_MERKLE_PATH_COLUMNS = ("bucket", "archive", "region", "range", "offset")
_FINDING_SCHEMA = "replica string, archive string, offset long, length long, url string, status string, repair_from string"


@dataclass(frozen=True)
class MerkleTrees:
    """Merkle trees for a set of replicas, stored in ``folder`` as one table per level."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls, spark: SparkSession, replica_paths: Mapping[str, str], folder: str
    ) -> "MerkleTrees":
        """Scan each named replica's folder once in full and write the trees to a new folder."""
        if len(replica_paths) < 2:
            raise ValueError("an audit needs at least two replicas")
        trees = cls(spark, folder)
        replica_dfs = (
            read_extents(spark, path).withColumn("replica", lit(name))
            for name, path in replica_paths.items()
        )
        path_columns = {
            "bucket": pmod(xxhash64("archive"), lit(BUCKETS)),
            "region": expr(f"offset div {REGION_BYTES}"),
            "range": expr(f"offset div {RANGE_BYTES}"),
        }
        reduce(DataFrame.union, replica_dfs).drop("block").withColumns(
            path_columns
        ).write.parquet(trees._path(len(_MERKLE_PATH_COLUMNS)))
        for depth in reversed(range(len(_MERKLE_PATH_COLUMNS))):
            _hash_parent_nodes(trees.level(depth + 1), depth).write.parquet(
                trees._path(depth)
            )
        folders.read_or_init_json_value(
            spark, f"{folder}/replicas.json", sorted(replica_paths)
        )
        return trees

    @property
    def replicas(self) -> list[str]:
        """The replica names. They are written last, so an incomplete build has none."""
        return folders.read_json_value(self.spark, f"{self.folder}/replicas.json")

    def level(self, depth: int) -> DataFrame:
        """Read every replica's nodes at ``depth``, with their ``sha256``. Depth 0 holds the roots."""
        return self.spark.read.parquet(self._path(depth))

    def audit(self) -> DataFrame:
        """Return one row per replica and faulty location, with a ``repair_from`` replica if available.

        ``status`` is ``corrupt`` for bytes that are not a valid record, ``missing`` if no record
        starts where another replica has a valid one, and ``diverged`` for a valid record that
        differs from the most common version; on a tie, all have diverged. An empty replica is missing
        every record. Corruption that is byte-identical across all replicas is not detected.
        """
        replicas, mismatched_df = self.replicas, None
        for depth in range(len(_MERKLE_PATH_COLUMNS) + 1):
            nodes_df = self.level(depth)
            if depth > 1:
                nodes_df = bloom_join(
                    nodes_df.withColumn("branch", _node_key(depth - 1)),
                    mismatched_df,
                    "branch",
                    "left_semi",
                )
            detail_columns = (
                ("length", "sound", "url") if depth == len(_MERKLE_PATH_COLUMNS) else ()
            )
            copies = sort_array(
                collect_list(struct("replica", "sha256", *detail_columns))
            ).alias("copies")
            copies_df = nodes_df.groupBy(_node_key(depth).alias("branch")).agg(copies)
            is_consistent = (size("copies") == len(replicas)) & (
                size(array_distinct("copies.sha256")) == 1
            )
            mismatched_df = materialize(copies_df.where(~is_consistent))
            if mismatched_df.isEmpty():
                return self.spark.createDataFrame([], _FINDING_SCHEMA)
        return _find_integrity_issues(mismatched_df, replicas)

    def _path(self, depth: int) -> str:
        return f"{self.folder}/level-{depth}"


def _node_key(depth: int) -> Column:
    return struct(lit(depth).alias("depth"), *_MERKLE_PATH_COLUMNS[:depth])


def _hash_parent_nodes(children_df: DataFrame, depth: int) -> DataFrame:
    """Compute each parent's hash from its children's keys and hashes, sorted by key."""
    sorted_children = sort_array(
        collect_list(struct(_MERKLE_PATH_COLUMNS[depth], "sha256"))
    )
    return children_df.groupBy("replica", *_MERKLE_PATH_COLUMNS[:depth]).agg(
        unhex(sha2(to_json(sorted_children), 256)).alias("sha256")
    )


def _find_integrity_issues(records_df: DataFrame, replicas: list[str]) -> DataFrame:
    valid_copies = F.filter("copies", lambda copy: copy["sound"])

    def count_votes(copy: Column) -> Column:
        return size(
            F.filter(valid_copies, lambda other: other["sha256"] == copy["sha256"])
        )

    def has_plurality(copy: Column) -> Column:
        return forall(
            valid_copies,
            lambda other: (other["sha256"] == copy["sha256"])
            | (count_votes(other) < count_votes(copy)),
        )

    consensus_copy = get(F.filter(valid_copies, has_plurality), 0)
    replica_copy = get(
        F.filter("copies", lambda copy: copy["replica"] == col("replica")), 0
    )
    status = (
        when(replica_copy.isNull(), when(size(valid_copies) > 0, "missing"))
        .when(~replica_copy["sound"], "corrupt")
        .when(~replica_copy["sha256"].eqNullSafe(consensus_copy["sha256"]), "diverged")
    )
    findings_df = records_df.withColumn("replica", explode(lit(replicas))).select(
        "replica",
        "branch.archive",
        "branch.offset",
        coalesce(replica_copy["length"], consensus_copy["length"]).alias("length"),
        coalesce(consensus_copy["url"], replica_copy["url"]).alias("url"),
        status.alias("status"),
        consensus_copy["replica"].alias("repair_from"),
    )
    return findings_df.where(col("status").isNotNull())
