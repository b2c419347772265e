"""Skew-resistant joins.

Nothing here forces a broadcast: Spark broadcasts a side that it measures to be small, and
shuffles it otherwise.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import batched
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tillstream.operators.sequences import Sequences
from tillstream.session import materialize, get_parallelism

PAIRS_PER_BLOCK = 1_000_000
# Up to NAMED_KEYS keys are pushed down to the scan as IN lists. Parquet can use a list for page
# skipping if it is no longer than ``spark.sql.parquet.pushdown.inFilterThreshold``.
NAMED_KEYS, KEYS_PER_LIST = 1024, 128
_KEY_RANGES, _RANGE_BITS = 64, 24


def lookup(
    facts: DataFrame, entries: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to the lookup table ``entries``, which has few rows per key. Null keys never match.

    Adaptive query execution (AQE) splits a hot key of ``facts`` across tasks, but only if both sides
    are shuffled for this join alone; an adjacent aggregate on the same key would share the shuffle
    and disable skew handling. Comparing with ``<=>`` gives the join its own partitioning.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    aliases = {name: f"_entry_{name}" for name in join_keys}
    if how in ("inner", "left_semi"):
        facts = _drop_null_keys(facts, join_keys)
    condition = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return facts.join(
        _drop_null_keys(entries, join_keys).withColumnsRenamed(aliases), condition, how
    ).drop(*aliases.values())


def filter_by_key_range(facts: DataFrame, entries: DataFrame, key: str) -> DataFrame:
    """Filter ``facts`` to the min/max key range of ``entries``, outside which no row can match.

    IDs increase over time, so this skips most fact files before a join with a few days of entries.
    """
    min_key, max_key = entries.agg(F.min(key), F.max(key)).first()
    return facts.where(col(key).between(min_key, max_key))


def build_key_pushdown_filter(wanted: DataFrame, key: str) -> Column:
    """Build a predicate matching at least the rows whose integer or string ``key`` is null or in ``wanted``.

    The predicate uses only literals, so a scan of files sorted by the key skips most of their pages.
    Small key sets become IN lists. Large ones become a range per non-empty bucket of integers, or a
    single min/max range if the keys are strings or span too many buckets.
    """
    key_col = col(key)
    is_integer = isinstance(wanted.schema[key].dataType, IntegralType)
    keys = wanted.select(key).dropna()
    sql_literal = (
        key_col.cast("string")
        if is_integer
        else concat(lit("string(X'"), F.hex(key_col), lit("')"))
    )
    literals = [
        row[0] for row in keys.select(sql_literal).distinct().take(NAMED_KEYS + 1)
    ]
    if len(literals) <= NAMED_KEYS:
        # A SQL string costs one JVM call per list, whereas ``isin`` would make several per key.
        predicates = [
            expr(f"`{key}` IN ({','.join(batch)})")
            for batch in batched(literals, KEYS_PER_LIST)
        ]
    else:
        bounds = F.min(key), F.max(key)
        ranges = (
            keys.groupBy(shiftright(key, _RANGE_BITS))
            .agg(*bounds)
            .take(_KEY_RANGES + 1)
            if is_integer
            else []
        )
        ranges = (
            ranges if 0 < len(ranges) <= _KEY_RANGES else keys.agg(*bounds).collect()
        )
        predicates = [key_col.between(*row[-2:]) for row in ranges]
    return reduce(or_, predicates, key_col.isNull())


def salted_join(
    left: DataFrame, right: DataFrame, key: str, pairs_per_block: int = PAIRS_PER_BLOCK
) -> DataFrame:
    """Run a many-to-many inner join, salting each key in proportion to its output size.

    A key can be small in bytes and still produce most of the result, which AQE does not detect.
    Its left rows are hashed into salt blocks, and its right rows are replicated to every block.
    """
    tagged_keys = left.select(key, lit(True).alias("_left")).unionByName(
        right.select(key, lit(False).alias("_left"))
    )
    left_count = count_if("_left")
    right_count = count_if(~col("_left"))
    blocks_needed = least(
        left_count, ceil(left_count.cast("double") * right_count / pairs_per_block)
    )
    hot_keys = materialize(
        tagged_keys.groupBy(key)
        .agg(blocks_needed.alias("_blocks"))
        .where(col("_blocks") > 1)
    )

    num_blocks = coalesce("_blocks", lit(1))
    salted = lookup(left, hot_keys, key).withColumn(
        "_block", pmod(xxhash64(*left.columns), num_blocks)
    )
    replicated = lookup(right, hot_keys, key).withColumn(
        "_block", explode(sequence(lit(0).cast("long"), num_blocks - 1))
    )
    # Fix the partition count: coalescing partitions by input size would undo the salting.
    num_partitions = get_parallelism(left.sparkSession)
    salted, replicated = (
        side.drop("_blocks").repartition(num_partitions, key, "_block")
        for side in (salted, replicated)
    )
    return salted.join(replicated, [key, "_block"]).drop("_block")


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time_cols: Sequence[str],
    name: str,
    copies: bool = False,
) -> DataFrame:
    """Join each probe row to its key's latest event at or before its time, as the struct column ``name``.

    Both DataFrames need the ``key`` and ``time_cols`` columns; events that tie on them must be
    identical. The struct holds the event's other columns and is null if no event matches. Null keys
    never match. Set ``copies`` to deduplicate both sides. The two sides are sorted together and
    scanned once, so no probe row is ever paired with more than one event.
    """
    value_cols = [
        column for column in events.columns if column not in (*key, *time_cols)
    ]
    event_structs = _drop_null_keys(events, key).select(
        *key, *time_cols, struct(*value_cols).alias("_event")
    )
    # Break ties between probe rows on their remaining columns. This is null for events, so they sort first.
    tiebreaker = struct(lit(0), *probes.drop(*key, *time_cols).columns)
    timeline = probes.withColumn("_probe", tiebreaker).unionByName(
        event_structs, allowMissingColumns=True
    )
    filled = (
        Sequences.of(timeline, key, [*time_cols, "_probe"], copies)
        .scan(latest={name: col("_event")})
        .rows
    )
    return filled.where(col("_probe").isNotNull()).select(*probes.columns, name)


def _drop_null_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.where(reduce(and_, (col(name).isNotNull() for name in key)))
