"""Incremental secret scanning over a version history, backed by a ledger of completed scans.

Each version's text is a *blob*, content-addressed by its SHA-256. The ledger records which rule
versions have run on each blob and the offsets of their findings; it never stores the secrets. A scan
processes only the (blob, rule version) pairs missing from the ledger, deduplicated across paths, and
then joins the findings back to every path.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    get,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from tillstream.llm.bloom import BloomFilter
from tillstream.llm.expressions import bind, text_or_empty
from tillstream.llm.secret_rules import RULES, SecretRule
from tillstream.operators.joins import lookup
from tillstream.session import Materializer, materialize, workspace
from tillstream.sources import folders

_FINDINGS_SCHEMA = "array<struct<rule: string, start: int, end: int>>"
_ENTRY_SCHEMA = (
    f"blob binary, rules array<string>, findings {_FINDINGS_SCHEMA}, scan string"
)


@dataclass(frozen=True)
class SecretLedger:
    """A scan ledger stored in ``folder``. Each scan commits its entries atomically, so it is safe to retry."""

    spark: SparkSession
    folder: str

    def entries(self) -> DataFrame:
        """Return one row per ``scan`` and scanned ``blob``, with the ``rules`` that ran and their ``findings``."""
        folders.create(self.spark, self.folder)
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(self.folder)

    def scan(
        self,
        versions: DataFrame,
        path_cols: Sequence[str] = ("doc_id",),
        rules: Sequence[SecretRule] = RULES,
    ) -> DataFrame:
        """Update the ledger and return each version's ``path_cols`` and ``secrets``.

        ``secrets`` lists (``kind``, ``start``, ``end``) with code point offsets, sorted by start and
        then by the order of ``rules``. Every input row produces a result, including duplicates and null
        paths; empty input returns no rows. Null text is treated as empty, texts of any length are
        scanned in full, and other columns are ignored.
        """
        if not rules:
            raise ValueError("a scan needs at least one rule")
        hashed_df = materialize(
            versions.select(struct(*path_cols).alias("path"), _content_hash())
        )
        with workspace(self.spark) as materializer:
            scanned_df = _scan_texts(
                self._unseen_texts(versions, hashed_df, rules, materializer), rules
            )
            folders.publish(
                scanned_df.withColumn("scan", lit(f"scan-{uuid.uuid4().hex}")),
                self.folder,
                ["scan"],
            )

        flagged_df = self.entries().where(size("findings") > 0)
        findings_df = flagged_df.groupBy("blob").agg(
            flatten(collect_list("findings")).alias("findings")
        )
        return lookup(hashed_df, findings_df, "blob").select(
            "path.*", _active_findings(rules).alias("secrets")
        )

    def _unseen_texts(
        self,
        versions: DataFrame,
        hashed_df: DataFrame,
        rules: Sequence[SecretRule],
        materializer: Materializer,
    ) -> DataFrame:
        """Return one ``text`` for each ``blob`` that still has pending ``rules``."""
        rule_versions = lit([rule.version for rule in rules])
        seen_df = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_list("rules")).alias("seen"))
        )
        blobs_df = materializer(
            hashed_df.groupBy("blob").count().join(seen_df, "blob", "left")
        )
        pending_df = blobs_df.select(
            "blob",
            coalesce(array_except(rule_versions, "seen"), rule_versions).alias("rules"),
        )
        pending_df = pending_df.where(size("rules") > 0)
        texts_df = versions.select(_content_hash(), text_or_empty().alias("text"))

        # New blobs with a single path are scanned in their input partition. Only the rest may need a shuffle.
        repeat_filter = BloomFilter.of(
            blobs_df.where(col("seen").isNotNull() | (col("count") > 1)), "blob"
        )
        new_texts_df = repeat_filter.misses(texts_df, "blob").withColumn(
            "rules", rule_versions
        )
        remaining_df = materializer(repeat_filter.hits(pending_df, "blob"))
        deduped_texts_df = (
            BloomFilter.of(remaining_df, "blob")
            .hits(texts_df, "blob")
            .dropDuplicates(["blob"])
        )
        return new_texts_df.unionByName(deduped_texts_df.join(remaining_df, "blob"))


def _content_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("blob")


def _scan_texts(texts_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    rule_findings = [
        when(array_contains("rules", rule.version), rule.findings(col("text")))
        for rule in rules
    ]
    return texts_df.select(
        "blob", "rules", flatten(array_compact(array(*rule_findings))).alias("findings")
    )


def _active_findings(rules: Sequence[SecretRule]) -> Column:
    """Return the sorted findings of the current rule versions, excluding those of retired versions."""
    rule_versions = lit([rule.version for rule in rules])
    kinds = lit([rule.kind for rule in rules])

    def to_sort_key(finding: Column) -> Column:
        rule_index = array_position(rule_versions, finding["rule"]).cast("int")
        start, end = (finding[name].alias(name) for name in ("start", "end"))
        return when(rule_index > 0, struct(start, rule_index.alias("rule"), end))

    def resolve_kind(finding: Column) -> Column:
        kind = element_at(kinds, finding["rule"])
        return struct(
            kind.alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        )

    # Concurrent scans may have recorded the same blob.
    def deduplicate(sorted_findings: Column) -> Column:
        return F.filter(
            sorted_findings,
            lambda finding, index: ~finding.eqNullSafe(get(sorted_findings, index - 1)),
        )

    findings = coalesce("findings", array().cast(_FINDINGS_SCHEMA))
    return transform(
        bind(sort_array(array_compact(transform(findings, to_sort_key))), deduplicate),
        resolve_kind,
    )
