"""Convert the router's raw order inserts into deduplicated header and line streams."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.calendar import day_or_today
from tillstream.plans import offsets, order_inserts
from tillstream.plans.dimensions import enrich_point_in_time
from tillstream.plans.order_inserts import INSERT_TOPICS
from tillstream.session import cached, computed, run_concurrently
from tillstream.sources.streams import open_stream
from tillstream.sources.topics import Topics
from tillstream.streaming.order_join import DEFAULT_SALTING, start_wide_order_upsert
from tillstream.streaming.runner import LIVE_TRIGGER, Trigger, start_job
from tillstream.streaming.spread import Spread
from tillstream.warehouse.ledgers import SeenIds
from tillstream.warehouse.tables import ChangeTables, IntakeTables


def start_order_intake(
    spark: SparkSession,
    routed: str,
    target: str,
    progress: str,
    as_of: str | date | None = None,
    topics: Topics | None = None,
    group: str = "order_intake",
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Decode and deduplicate the order inserts in the router's target ``routed``, keeping the first per ID.

    An insert can be redelivered at any later time, e.g. by a new snapshot, so seen IDs are persisted
    in a table. Headers are enriched with the user and province as of their arrival time, using the
    dimension history, so the result does not depend on how far this job lags behind the router.

    With ``topics``, inserts are consumed from the router's two insert topics instead. Each partition's
    next offset is then committed under ``group`` after every batch, and the job resumes from there.
    """
    router_tables = ChangeTables(spark, routed)
    tables = IntakeTables(spark, target)
    for table in (tables.headers, tables.lines, tables.without_id, tables.offsets):
        table.create()
    seen_ids = SeenIds(spark, f"{target}/orders_taken", order_inserts.ROW_KEY_SCHEMA)

    def write_enriched_headers(new_inserts: DataFrame, batch_id: str) -> None:
        headers = order_inserts.headers(new_inserts)
        with computed(headers), cached(router_tables.history_for(headers)) as history:
            tables.headers.append(
                enrich_point_in_time(headers, history, day_or_today(as_of)), batch_id
            )

    def process_batch(facts: DataFrame, batch_id: str) -> None:
        deduplicated = order_inserts.deduplicate_inserts(facts)
        with cached(deduplicated), computed(
            seen_ids.unseen(deduplicated)
        ) as new_inserts:
            run_concurrently(
                spark,
                lambda: write_enriched_headers(new_inserts, batch_id),
                lambda: tables.lines.append(order_inserts.lines(new_inserts), batch_id),
                lambda: tables.without_id.append(
                    facts.where(col("id").isNull()), batch_id
                ),
            )
            seen_ids.add(new_inserts)
        if topics:
            tables.offsets.append(
                offsets.get_offsets_to_commit(
                    facts.select("relay.*"), group, col("topic")
                ),
                batch_id,
            )

    def resume_from_offsets(topic: str) -> DataFrame:
        messages = topics.stream(
            topic, offsets.get_group_offsets(tables.offsets.read(), group, topic)
        )
        return messages.withColumn("topic", lit(topic))

    if topics:
        inserts = order_inserts.parse_published_facts(
            reduce(DataFrame.union, map(resume_from_offsets, INSERT_TOPICS))
        )
    else:
        inserts = open_stream(
            spark,
            router_tables.fact_source(*INSERT_TOPICS),
            tables.without_id.schema,
            in_order=True,
        )
    return start_job(
        "order-intake",
        order_inserts.with_ids(inserts),
        process_batch,
        progress,
        trigger,
    )


def start_intake_join(
    spark: SparkSession,
    intake: str,
    target: str,
    progress: str,
    spread: Spread = DEFAULT_SALTING,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Join the headers and lines written by the intake job, and upsert them into the wide order table."""
    tables = IntakeTables(spark, intake)
    headers, lines = (
        open_stream(spark, table.create().path, table.schema, in_order=True)
        for table in (tables.headers, tables.lines)
    )
    return start_wide_order_upsert(
        headers, lines, lambda enriched: enriched, target, progress, spread, trigger
    )
