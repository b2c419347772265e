"""A persistent document collection, modified in bulk by DataFrames of requests."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillstream.plans import documents
from tillstream.session import cached, run_concurrently
from tillstream.sources.append_table import AppendTable
from tillstream.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class UpdateResult:
    """The ids and count of the documents modified by an update-by-query."""

    ids: DataFrame
    count: int


class Collection:
    """A collection of full documents keyed by ``id``. Writes persist only the documents they change.

    Requests that cannot be applied are recorded in ``failures`` instead of failing the write.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.path = path
        self._table = KeyedTable(spark, f"{path}/documents", schema, ["id"])
        self.failures = AppendTable(spark, f"{path}/failures", documents.FAILURE_SCHEMA)

    def create(self) -> "Collection":
        """Create an empty collection if it does not exist. Reading a missing collection raises an error."""
        self._table.create()
        self.failures.create()
        return self

    def load(self, df: DataFrame) -> "Collection":
        """Upsert documents by id. The ids in ``df`` must be unique."""
        self._table.upsert(df)
        return self.create()

    def read(self) -> DataFrame:
        """Return the current version of every document."""
        return self._table.read()

    def by_id(self, ids_df: DataFrame) -> DataFrame:
        """Return each row of ``ids_df`` with the document matching its ``id`` and a ``found`` flag."""
        return documents.fetch_by_id(ids_df, self._named_by(ids_df))

    def get(self, requests: DataFrame) -> DataFrame:
        """Return the document and a ``found`` flag for each ``get`` request."""
        return self.by_id(requests.where(col("op") == "get").select("seq", "id"))

    def apply(
        self,
        requests: DataFrame,
        ops: Sequence[str] = documents.KEYED_WRITE_OPS,
        batch: str | None = None,
    ) -> DataFrame:
        """Idempotently apply the requests with the given ``ops`` in ``seq`` order.

        ``put`` upserts a full document, ``update`` sets the fields in ``set_fields`` on an existing
        document, and ``delete`` removes one. Returns, per id, the number of ``requests`` and whether
        the document ``existed`` before and ``exists`` now.
        """
        if not ops or set(ops) - set(documents.KEYED_WRITE_OPS):
            raise ValueError(
                f"the keyed writes are {documents.KEYED_WRITE_OPS}, got {ops}"
            )
        self.create()
        writes = requests.where(col("op").isin(*ops))
        existing_docs = self._named_by(writes)
        net_changes = documents.compute_net_changes(writes, existing_docs)
        failed_writes = documents.find_writes_without_id(writes)
        if "update" in ops:
            failed_writes = failed_writes.unionByName(
                documents.find_updates_to_missing_documents(
                    writes, existing_docs, mixed=set(ops) != {"update"}
                )
            )
        # Failures depend on the pre-write state, so save them first. A retry keeps the original failures.
        batch = batch or uuid.uuid4().hex
        self.failures.append(failed_writes, batch)
        self.failures.seal(batch)
        self._table.upsert(
            net_changes.where(col("existed") | col("exists")), deleted=~col("exists")
        )
        return net_changes.select("id", "requests", "existed", "exists")

    def append(self, requests: DataFrame, batch: str | None = None) -> DataFrame:
        """Insert the document of each ``post`` request with a generated id, and return each ``seq`` with its ``id``.

        Calling this again inserts duplicates with new ids, unless the same ``batch`` name is passed.
        """
        new_docs = documents.with_generated_ids(
            requests.where(col("op") == "post"), batch or uuid.uuid4().hex
        )
        self._table.upsert(new_docs)
        return new_docs.select("seq", "id")

    def update_where(
        self,
        condition: str | Column,
        assignments: Mapping[str, str | Column],
        params: Mapping[str, object] | None = None,
    ) -> UpdateResult:
        """Apply ``assignments`` once to every document that matches ``condition``.

        For example ``update_where("score >= params.low", {"score": "score + 1"}, {"low": 5})``.
        """
        with cached(
            documents.update_matching_documents(
                self.read(), condition, assignments, params
            )
        ) as updated_docs:
            count, _ = run_concurrently(
                updated_docs.sparkSession,
                updated_docs.count,
                lambda: self._table.upsert(updated_docs),
            )
        return UpdateResult(updated_docs.select("id"), count)

    def replace_term(self, field: str, term: object, value: object) -> UpdateResult:
        """Set ``field`` to ``value`` on every document where it exactly equals ``term``."""
        return self.update_where(col(field) == lit(term), {field: lit(value)})

    def _named_by(self, requests: DataFrame) -> DataFrame:
        return self._table.matching(requests.select("id").distinct())
