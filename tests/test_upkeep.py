"""Tests that daily compaction and archiving preserve every row, even with interruptions or concurrent writes."""

import math

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, md5

from tests.support import (
    FileStreamSource,
    get_parquet_mtimes,
    frame,
    make_message,
    rows,
)
from tillstream import cli
from tillstream.schemas import LONG, MESSAGE, STRING, build_schema
from tillstream.sources import folders
from tillstream.sources.append_table import AppendTable
from tillstream.sources.streams import open_stream
from tillstream.streaming.log_split import start_log_split
from tillstream.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    await_termination,
    start_job,
)
from tillstream.warehouse.tables import LogTables
from tillstream.warehouse.upkeep import close_days

ROW_SCHEMA = build_schema(id=LONG, note=STRING, dt=STRING)
COLD = "2024-06-16"
CLOSED = "2024-06-17"
OPEN = "2024-06-19"


@pytest.fixture
def tables(spark, tmp_path):
    """Return a table with three batches, each with a duplicated row in three date partitions, and its empty archive."""
    table, archive = (
        AppendTable(spark, str(tmp_path / name), ROW_SCHEMA, ("dt",)).create()
        for name in ("table", "archive")
    )
    for batch_id in range(3):
        records = [(batch_id, None, day) for day in (COLD, CLOSED, OPEN)] * 2
        table.append(frame(spark, ROW_SCHEMA, records).coalesce(1), str(batch_id))
    return table, archive


def run_maintenance(table, archive, **options):
    return rows(
        close_days(table.spark, table.path, archive.path, OPEN, keep_days=2, **options)
    )


def read_live_and_archived_rows(table, archive):
    return rows(table.read().union(archive.read()))


def test_compacts_closed_partitions_and_archives_cold_ones_idempotently(
    tables, tmp_path
):
    original_rows = read_live_and_archived_rows(*tables)
    open_partition_mtimes = get_parquet_mtimes(tmp_path / "table" / f"dt={OPEN}")
    assert run_maintenance(*tables) == [
        (COLD, "archived", 3, 1),
        (CLOSED, "merged", 3, 1),
        (OPEN, "open", 3, 3),
    ]
    assert read_live_and_archived_rows(*tables) == original_rows and set(
        rows(tables[1].read(), "dt")
    ) == {(COLD,)}
    first_run_mtimes = get_parquet_mtimes(tmp_path)
    assert (
        open_partition_mtimes.items() <= first_run_mtimes.items()
        and len(get_parquet_mtimes(tmp_path / "table" / "_replaced")) == 6
    )
    assert run_maintenance(*tables) == [
        (COLD, "archived", 1, 1),
        (CLOSED, "merged", 1, 1),
        (OPEN, "open", 3, 3),
    ]
    assert get_parquet_mtimes(tmp_path) == first_run_mtimes


@pytest.mark.parametrize(
    "step",
    [".json", f"dt={CLOSED}/batch=1", f"table/dt={CLOSED}/batch=merged", "_plan.json"],
)
def test_interrupted_run_can_be_retried_after_late_batch(
    spark, tables, monkeypatch, step
):
    original_rows = read_live_and_archived_rows(*tables)
    original_rename = folders.rename

    def fail_at_step(spark, source, target):
        if step in target:
            raise OSError("on purpose")
        original_rename(spark, source, target)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="on purpose"):
        patched.setattr(folders, "rename", fail_at_step)
        run_maintenance(*tables)
    late_rows = [(9, "late", COLD), (9, "late", CLOSED)]
    tables[0].append(frame(spark, ROW_SCHEMA, late_rows), "3")
    assert [files_after for *_, files_after in run_maintenance(*tables)] == [1, 1, 3]
    assert read_live_and_archived_rows(*tables) == original_rows + late_rows


def test_jobs_do_not_rewrite_or_reprocess_compacted_rows(spark, tables, tmp_path):
    table, counts = tables[0], []

    def consume():
        stream_df = open_stream(spark, table.path, build_schema(id=LONG))
        query = start_job(
            "count",
            stream_df,
            lambda batch_df, _: counts.append(batch_df.count()),
            f"{tmp_path}/count",
            AVAILABLE_NOW_TRIGGER,
        )
        await_termination(query)

    consume()
    run_maintenance(*tables)
    table.append(frame(spark, ROW_SCHEMA, [(2, None, COLD), (2, None, CLOSED)]), "2")
    table.append(frame(spark, ROW_SCHEMA, [(3, None, CLOSED)]), "3")
    consume()
    assert counts == [18, 1]


def test_large_partition_file_count_is_bounded_by_target_file_size(
    spark, tables, tmp_path
):
    large_df = spark.range(0, 60_000, 1, 40).select(
        "id", md5(col("id").cast("string")).alias("note")
    )
    tables[0].append(large_df.withColumn("dt", lit(CLOSED)), "3")
    files_after = run_maintenance(*tables, file_megabytes=0.5)[1][3]
    partition_bytes = sum(
        path.stat().st_size
        for path in get_parquet_mtimes(tmp_path / "table" / f"dt={CLOSED}")
    )
    assert (
        1 < files_after <= math.ceil(partition_bytes / 2**19)
        and len(read_live_and_archived_rows(*tables)) == 60_018
    )


def test_compaction_writes_one_file_per_task_without_sorting(
    spark, tmp_path, monkeypatch
):
    table = AppendTable(spark, str(tmp_path / "table"), ROW_SCHEMA, ("dt",)).create()
    records = [(day, None, f"2024-06-{day:02d}") for day in range(1, 13)]
    for batch_id in "01":
        table.append(frame(spark, ROW_SCHEMA, records).coalesce(1), batch_id)
    writer_limits = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    close_days(spark, table.path, str(tmp_path / "archive"), OPEN)
    task_ids = [
        path.name.partition("part-")[2][:5]
        for path in (tmp_path / "table").glob("dt=*/*/*.parquet")
    ]
    assert len(task_ids) == len(set(task_ids)) == len(records) and rows(
        table.read()
    ) == sorted(records * 2)
    # Spark sorts a task's rows unless the concurrent writer limit exceeds the number of files it writes.
    assert (
        min(writer_limits) > 1
        and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    )


def test_cli_archives_table_written_by_streaming_job(spark, tmp_path):
    source = FileStreamSource(tmp_path / "inbox", MESSAGE)
    rejects = LogTables(spark, str(tmp_path)).rejects
    source.send(make_message(0, "plain text"))
    await_termination(
        start_log_split(
            spark,
            source.path,
            str(tmp_path),
            str(tmp_path / "progress"),
            trigger=AVAILABLE_NOW_TRIGGER,
        )
    )
    original_rows = rows(rejects.read())
    archive = AppendTable(spark, str(tmp_path / "archive"), rejects.schema)
    cli_args = [
        "--table",
        rejects.path,
        "--archive",
        archive.path,
        "--as-of",
        "2999-01-01",
    ]
    cli.main(["admin", "close-days", *cli_args], spark)
    assert rejects.read().isEmpty() and rows(archive.read()) == original_rows != []
    with pytest.raises(ValueError):
        close_days(spark, rejects.path, f"{rejects.path}/inside")
