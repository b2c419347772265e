"""Routing lists that classify each database table as ``fact``, ``dim``, both or neither."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from tillstream.operators.records import create_single_row_df
from tillstream.schemas import ROUTE_RULE
from tillstream.sources import folders
from tillstream.sources.keyed_table import KeyedTable

LIST_NAMES = ("fact", "dim")

Rule = tuple[str, str]


class RoutingLists:
    """Routing rules stored at ``path`` as read-only Parquet, or as a keyed table editable while the router runs."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, ROUTE_RULE, ROUTE_RULE.names)

    def read(self) -> DataFrame:
        """Return the current rules as ``table_name`` and ``list_name`` columns."""
        if self._table.exists():
            return self._table.read()
        return self._table.spark.read.schema(ROUTE_RULE).parquet(self._table.path)

    def load(self, rules_df: DataFrame) -> "RoutingLists":
        """Deduplicate and upsert the given rules."""
        self._editable().upsert(rules_df.distinct())
        return self

    def edit(self, add: Sequence[Rule] = (), remove: Sequence[Rule] = ()) -> None:
        """Add and remove (table, list) pairs atomically, so that no batch sees a partial update."""
        delete_flags = {
            **dict.fromkeys(map(tuple, add), False),
            **dict.fromkeys(map(tuple, remove), True),
        }
        if not delete_flags or any(
            list_name not in LIST_NAMES for _, list_name in delete_flags
        ):
            raise ValueError(
                f"an edit needs pairs of a table and one of {LIST_NAMES}, got {list(delete_flags)}"
            )
        edits_array = array(
            *(
                struct(*map(lit, rule), lit(is_deleted))
                for rule, is_deleted in delete_flags.items()
            )
        )
        edits_df = (
            create_single_row_df(self._table.spark)
            .select(inline(edits_array))
            .toDF(*ROUTE_RULE.names, "removed")
        )
        self._editable().upsert(edits_df, deleted=col("removed"))

    def _editable(self) -> KeyedTable:
        if not self._table.exists() and folders.exists(
            self._table.spark, self._table.path
        ):
            raise ValueError(
                f"{self._table.path} holds fixed lists; load them into a new location to edit them"
            )
        return self._table
