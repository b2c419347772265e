"""CDC router that writes facts to one output per table and operation, and dimensions to a keyed store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.ranking import first_per_key
from tillstream.plans import changes
from tillstream.schemas import MESSAGE
from tillstream.session import computed, run_concurrently
from tillstream.sources.streams import Source, open_stream
from tillstream.sources.topics import Topics, to_forwarded_messages
from tillstream.streaming.runner import LIVE_TRIGGER, Trigger, start_job
from tillstream.warehouse.routing import RoutingLists
from tillstream.warehouse.tables import ChangeTables


def start_router(
    spark: SparkSession,
    source: Source,
    rules: str,
    target: str,
    progress: str,
    topics: Topics | None = None,
    trigger: Trigger = LIVE_TRIGGER,
) -> StreamingQuery:
    """Route CDC events using the routing lists at ``rules``, which are reloaded for every micro-batch.

    Snapshot rows and live changes are handled the same way. Dimension entries store the position of their
    change event, so a replay never restores a stale row. If ``topics`` is set, facts are also published.
    """
    tables = ChangeTables(spark, target)
    for table in (
        tables.facts,
        tables.dimensions,
        tables.dimension_history,
        tables.rejects,
    ):
        table.create()
    routing_lists = RoutingLists(spark, rules)

    def route_batch(batch_df: DataFrame, batch_name: str) -> None:
        with computed(
            changes.route_changes(batch_df, routing_lists.read())
        ) as routed_df:
            dimension_changes = changes.get_dimension_changes(routed_df)
            facts = changes.facts(routed_df)
            run_concurrently(
                spark,
                lambda: tables.dimensions.upsert(
                    first_per_key(
                        dimension_changes, ["target"], changes.latest_first_sort_keys()
                    )
                ),
                lambda: tables.dimension_history.upsert(dimension_changes),
                lambda: tables.rejects.append(
                    changes.get_unroutable_messages(routed_df), batch_name
                ),
            )
            # Write facts last, so all earlier dimension changes are stored by the time a downstream job sees a fact.
            tables.facts.append(facts, batch_name)
            if topics:
                topics.publish(
                    to_forwarded_messages(
                        facts, col("target"), col("data"), col("row_id")
                    ),
                    batch_name,
                )

    change_events = changes.parse_changes(open_stream(spark, source, MESSAGE))
    return start_job("change-router", change_events, route_batch, progress, trigger)
