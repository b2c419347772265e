"""Readers for the corpus tables, each a Parquet file or directory named ``<table>.parquet``.

=============  ===================================================
``documents``  ``doc_id``, ``text``, ``source`` and any others
``labels``     ``doc_id``, and ``quality`` and ``toxic`` as 0 or 1
``benchmark``  ``item_id``, ``text``
``pages``      ``page_id``, ``url``, ``html``
=============  ===================================================
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.operators.records import ensure_parallelism
from tillstream.sources.tables import table_path

ARROW_BATCH_BYTES = 4 << 20
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use every core."""
    return ensure_parallelism(read_corpus(spark, data_dir, "documents"), ["doc_id"])


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` (as a long, for stable hashing) and ``text``, and apply :func:`limit_arrow_batch_size`."""
    return limit_arrow_batch_size(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Spark's default of 10,000 rows can be hundreds of megabytes of text, held in both the JVM and
    Python. Plans are evaluated lazily, so the limit remains set on the session.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return df
