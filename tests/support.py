"""Helpers for building small test inputs and comparing results."""

import io
import json
import math
from contextlib import redirect_stdout
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta, timezone
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.schemas import INPUT_TABLES

SHOP_TIMEZONE = timezone(timedelta(hours=8))


@dataclass
class InputTables:
    """A directory of Parquet input tables, also exposed as DuckDB views."""

    path: str

    @cached_property
    def database(self) -> duckdb.DuckDBPyConnection:
        connection = duckdb.connect()
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{self.path}/{name}.parquet')"
            )
        return connection

    def rows(self, sql: str) -> list[tuple]:
        return self.database.execute(sql).fetchall()


def at(local_time: str) -> datetime:
    """Convert an ISO timestamp in the shop's time zone to a UTC datetime."""
    return (
        datetime.fromisoformat(local_time).replace(tzinfo=SHOP_TIMEZONE).astimezone(UTC)
    )


def ms(local_time: str) -> int:
    """Convert an ISO timestamp in the shop's time zone to epoch milliseconds."""
    return round(at(local_time).timestamp() * 1000)


def arrow_table(schema: StructType, records) -> pa.Table:
    """Build an Arrow table from dicts or tuples, filling missing fields with null."""
    dicts = [
        record if isinstance(record, dict) else dict(zip(schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(dicts, to_arrow_schema(schema))


def frame(spark: SparkSession, schema: StructType | str, records) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, records), schema)


class FileStreamSource:
    """A streaming source directory that receives one Parquet file per ``send`` call."""

    def __init__(self, directory: Path, schema: StructType):
        directory.mkdir()
        self.folder = directory
        self.schema = schema
        self.path = str(directory)
        self.files = 0

    def send(self, *records) -> None:
        self.files += 1
        temp_file = self.folder / f".{self.files}.parquet"
        pq.write_table(arrow_table(self.schema, records), temp_file)
        temp_file.rename(self.folder / f"{self.files}.parquet")


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once ``df`` has been collected, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    """Map each Parquet file under ``directory`` to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the last batch wrote its output."""
    last_commit = max(
        (
            path
            for path in (checkpoint_dir / "commits").iterdir()
            if path.name.isdigit()
        ),
        key=lambda p: int(p.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def view(
    log_id: int,
    mid: str | None,
    event_time: str,
    arrival_time: str | None = None,
    **fields,
) -> dict:
    """Build a page view record, defaulting to an entry page view with no arrival delay."""
    return {
        "log_id": log_id,
        "mid": mid,
        "ts": ms(event_time),
        "arrived_at": at(arrival_time or event_time),
        "during_time": 0,
        **fields,
    }


def make_message(
    offset: int, payload, arrival_time: str = "2024-06-01 12:00", partition: int = 0
) -> dict:
    """Build a topic message, serializing a dict payload as JSON."""
    serialized = (
        json.dumps(payload, ensure_ascii=False)
        if isinstance(payload, dict)
        else payload
    )
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "arrived_at": at(arrival_time),
        "payload": serialized,
    }


def make_cdc_message(
    offset: int, table: str, kind: str, arrival_time: str = "2024-06-01 12:00", **data
) -> dict:
    """Build a topic message containing a CDC event."""
    return make_message(
        offset, {"table": table, "type": kind, "data": data}, arrival_time
    )


def _normalize_rows(table: pa.Table) -> list[tuple]:
    def normalize_value(column: str, value):
        return (
            json.dumps(json.loads(value), sort_keys=True) if column == "data" else value
        )

    def sort_key(row: tuple):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(
        (
            tuple(normalize_value(*cell) for cell in row.items())
            for row in table.to_pylist()
        ),
        key=sort_key,
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``df`` has the same columns, types and rows as the SQL result.

    Row order is ignored, and JSON in the ``data`` column is compared by value.
    """
    actual = df.toArrow()
    expected = pa.table(connection.sql(sql))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _normalize_rows(actual), _normalize_rows(expected)
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
