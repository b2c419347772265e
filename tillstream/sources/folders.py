"""Directory operations and atomic writes on any file system Spark is configured to use."""

import json
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession

# Above this threshold, file system calls run concurrently or are replaced by a single listing.
_MAX_SEQUENTIAL_CALLS = 16


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects; PySpark has no file system API of its own."""
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on the local file system."""
    return _get_fs_and_path(spark, path)[0].getUri().getScheme() == "file"


def size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of everything matching a path or glob, including subdirectories."""
    fs, glob = _get_fs_and_path(spark, pattern)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(glob) or ()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, with the scheme and authority Spark would use."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def find(spark: SparkSession, root: str, *patterns: str) -> list[str]:
    """Return the sorted relative paths under ``root`` that match any glob. All globs must have the same depth."""
    if not patterns:
        return []
    combined_pattern = (
        patterns[0] if len(patterns) == 1 else "{" + ",".join(patterns) + "}"
    )
    fs, glob = _get_fs_and_path(spark, f"{root}/{combined_pattern}")
    paths = [status.getPath().toString() for status in fs.globStatus(glob) or ()]
    depth = patterns[0].count("/") + 1
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def create(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted when the application exits. The path must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    create(spark, path)
    fs.deleteOnExit(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _hadoop_path(spark, target)):
        raise OSError(f"could not rename {source} to {target}")


def rename_all(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Call :func:`rename` for each source and target pair, concurrently if there are many."""
    with ThreadPoolExecutor(_MAX_SEQUENTIAL_CALLS) as pool:
        list(
            (pool.map if len(targets) > _MAX_SEQUENTIAL_CALLS else map)(
                partial(rename, spark), targets, targets.values()
            )
        )


def remove_owned_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that the caller created earlier in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def read_or_init_json_value(spark: SparkSession, path: str, value: object) -> object:
    """Read the JSON value from a small file, first initializing the file with ``value`` if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with closing(fs.create(_hadoop_path(spark, temp_path), False)) as stream:
            stream.write(json.dumps(value).encode())
        rename(spark, temp_path, path)
    return read_json_value(spark, path)


def read_json_value(spark: SparkSession, path: str, line: int = 0) -> object:
    """Read the JSON value on the given zero-based line of a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes().splitlines()[line])


def publish(
    rows: DataFrame, root: str, partition_by: Sequence[str], **options: object
) -> list[str]:
    """Write each Parquet partition atomically under ``root`` and return the directories created.

    Rows are written to a hidden staging directory and then renamed into place. Existing partitions
    are never modified, so retrying an interrupted write adds only the missing ones, and a stream
    reading ``root`` never sees a file change or disappear.
    """
    spark = rows.sparkSession
    staging_dir = f"{root}/_staging-{uuid.uuid4().hex}"
    try:
        rows.write.options(**options).partitionBy(*partition_by).parquet(staging_dir)
        partitions = find(
            spark, staging_dir, "/".join(f"{column}=*" for column in partition_by)
        )
        return move_missing_partitions(spark, staging_dir, root, partitions)
    finally:
        remove_owned_dir(spark, staging_dir)


def move_missing_partitions(
    spark: SparkSession, source: str, target: str, partitions: Sequence[str]
) -> list[str]:
    """Move partitions of equal depth by renaming each one's topmost directory missing from ``target``."""
    pending, moved_paths, depth = (
        [partition.split("/") for partition in partitions],
        [],
        1,
    )
    while pending and depth <= len(pending[0]):
        prefixes = {"/".join(parts[:depth]) for parts in pending}
        missing = prefixes - _find_existing_paths(spark, target, prefixes)
        rename_all(
            spark,
            {f"{source}/{prefix}": f"{target}/{prefix}" for prefix in sorted(missing)},
        )
        moved_paths += [
            f"{target}/{'/'.join(parts)}"
            for parts in pending
            if "/".join(parts[:depth]) in missing
        ]
        pending = [parts for parts in pending if "/".join(parts[:depth]) not in missing]
        depth += 1
    return moved_paths


def _find_existing_paths(spark: SparkSession, root: str, paths: set[str]) -> set[str]:
    """Return the relative ``paths`` that exist under ``root``. All paths must have the same depth."""
    if len(paths) <= _MAX_SEQUENTIAL_CALLS:
        return {path for path in paths if exists(spark, f"{root}/{path}")}
    levels = (set(names) for names in zip(*(path.split("/") for path in paths)))
    return paths & set(
        find(
            spark,
            root,
            "/".join(names.pop() if len(names) == 1 else "*" for names in levels),
        )
    )
