"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "digest",
    "spans",
    "score",
    "label",
    "count",
    "blob",
    "stream",
    "_probe",
    "_word",
    "a.b",
)
_SYLLABLES = "ba ke mi no su ta ri lo pe du ñe zö".split()


def create_documents_df(
    spark: SparkSession, records, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with the operators' internal names."""
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return frame(spark, schema, records).coalesce(3).select("*", *extra_columns)


def generate_random_words(chance: random.Random, num_words: int) -> list[str]:
    return [
        "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 4)))
        for _ in range(num_words)
    ]


def prose(chance: random.Random, lines: int) -> str:
    return "\n".join(
        " ".join(generate_random_words(chance, chance.randint(6, 20))).capitalize()
        + "."
        for _ in range(lines)
    )


def apply_random_edits(
    chance: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        words[chance.randrange(len(words))] = f"edit{chance.randrange(10**9)}"
    return words


def split(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
