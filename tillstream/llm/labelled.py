"""Bounded, deterministic samples of labelled rows for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, make_valid_utf8, xxhash64

from tillstream.llm.corpus import select_texts


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` is in ``fold``, by the CRC-32 of its string form. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_by_hash(df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows, selected and ordered by a hash of their values, regardless of partitioning."""
    return df.orderBy(xxhash64(*df.columns), *df.columns).limit(limit)


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, label_column: str, limit: int
) -> DataFrame:
    """Return the document ``text`` and boolean ``label`` for up to ``limit`` labelled ids.

    Null labels and ids are skipped, and an id with conflicting labels counts as positive. Only the
    sampled ids are broadcast, so the corpus is scanned but not shuffled.
    """
    valid_labels_df = labels_df.where(
        col("doc_id").isNotNull() & col(label_column).isNotNull()
    )
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        (F.max(label_column).cast("int") > 0).alias("label")
    )
    return (
        sanitize_utf8(docs_df)
        .join(broadcast(sample_by_hash(doc_labels_df, limit)), "doc_id")
        .select("text", "label")
    )


def sanitize_utf8(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing invalid UTF-8 byte sequences."""
    return select_texts(docs_df).withColumn("text", make_valid_utf8("text"))
