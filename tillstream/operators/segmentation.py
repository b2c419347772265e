"""Word segmentation for Han text, by joining its character n-grams with a dictionary table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_union,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    element_at,
    explode,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from tillstream.functions.text import HAN, NON_HAN_WORD
from tillstream.operators.joins import lookup
from tillstream.session import materialize


def learn_dictionary(df: DataFrame, text_col: str, min_variety: int = 2) -> DataFrame:
    """Learn a ``word`` table from the corpus using accessor variety (Feng et al., 2004).

    A word has varied left and right contexts, whereas a word fragment keeps the same neighbour.
    Each distinct adjacent character counts once, as does each text with a Han run boundary on that side.
    Word length is unbounded: each pass doubles it at the positions whose longest candidate still repeats.
    """
    runs = (
        df.select(text_col)
        .distinct()
        .select(
            explode(
                array_distinct(regexp_extract_all(text_col, lit(f"{HAN}{{2,}}"), 0))
            ).alias("run")
        )
    )
    run_chars = (
        runs.groupBy("run")
        .count()
        .select("count", regexp_extract_all("run", lit(HAN), 0).alias("letters"))
    )
    positions = _explode_positions(run_chars)
    lengths = range(2, 9)
    ngram_dfs = []
    while not ngram_dfs or not positions.isEmpty():
        ngram_dfs.append(_explode_substrings(positions, lengths))
        longest = _explode_substrings(positions, lengths[-1:])
        repeated = (
            longest.groupBy("word").sum("count").where(col("sum(count)") >= min_variety)
        )
        positions = materialize(
            lookup(longest, repeated, "word", "left_semi").select(*positions.columns)
        )
        lengths = range(lengths.stop, 2 * lengths.stop)

    candidates = reduce(DataFrame.union, ngram_dfs)
    prev_char = get("letters", col("start") - 1)
    next_char = get("letters", col("start") + col("length"))
    contexts = candidates.select(
        "word",
        "count",
        posexplode(array(prev_char, next_char)).alias("side", "neighbour"),
    )
    boundary_count = F.sum(when(col("neighbour").isNull(), col("count")).otherwise(0))
    side_variety = contexts.groupBy("word", "side").agg(
        (count_distinct("neighbour") + boundary_count).alias("variety")
    )
    return (
        side_variety.groupBy("word")
        .agg(F.min("variety").alias("variety"))
        .where(col("variety") >= min_variety)
    )


def segment(df: DataFrame, text_col: str, dictionary: DataFrame) -> DataFrame:
    """Segment each distinct text into the word arrays ``coarse`` and ``fine``, dropping texts with no words.

    ``coarse`` uses forward maximum matching, falling back to single characters. ``fine`` adds every
    other dictionary word in the text, such as the parts of a compound. Both include non-Han
    alphanumeric runs as lowercase words. Dictionary entries may be duplicated or padded with
    whitespace, and every word length in the dictionary is tried.
    """
    vocab = dictionary.select(
        regexp_extract("word", rf"(?U)\A\s*({HAN}+)\s*\z", 1).alias("word")
    )
    lengths = sorted({1, *vocab.agg(collect_set(F.length("word"))).first()[0]} - {0})
    hashed_texts = (
        df.select(text_col).distinct().withColumn("_text", unhex(sha2(text_col, 256)))
    )
    runs = posexplode(
        regexp_extract_all(text_col, lit(f"{HAN}+|{NON_HAN_WORD}"), 0)
    ).alias("run", "written")
    chars = regexp_extract_all("written", lit(f"{HAN}|{NON_HAN_WORD}"), 0).alias(
        "letters"
    )
    run_chars = hashed_texts.select("_text", runs).select("_text", "run", chars)
    candidates = _explode_substrings(_explode_positions(run_chars), lengths).drop(
        "letters"
    )
    flagged = lookup(
        candidates, vocab.withColumn("listed", lit(True)).distinct(), "word"
    )
    span = struct("run", "start", (-col("length")).alias("shortness"), "word", "listed")
    # The collected list is bounded: it covers one text, with at most one span per position and length.
    spans = (
        flagged.where(col("listed") | (col("length") == 1))
        .groupBy("_text")
        .agg(sort_array(collect_list(span)).alias("spans"))
    )
    segmented = spans.withColumn("chosen", _forward_maximum_match(col("spans")))
    fine_spans = sort_array(
        array_union("chosen", F.filter("spans", lambda candidate: candidate["listed"]))
    )
    words = segmented.select(
        "_text", col("chosen.word").alias("coarse"), fine_spans["word"].alias("fine")
    )
    return hashed_texts.join(words, "_text").drop("_text")


def _explode_positions(run_chars: DataFrame) -> DataFrame:
    return run_chars.withColumn("start", explode(sequence(lit(0), size("letters") - 1)))


def _explode_substrings(positions: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Emit the n-gram at ``start`` as ``word``, for each ``length`` that fits within ``letters``."""
    valid_lengths = F.filter(
        lit(list(lengths)), lambda length: col("start") + length <= size("letters")
    )
    exploded = positions.withColumn("length", explode(valid_lengths))
    return exploded.withColumn(
        "word",
        lower(array_join(F.slice("letters", col("start") + 1, col("length")), "")),
    )


def _forward_maximum_match(spans: Column) -> Column:
    """Greedily select non-overlapping spans. ``spans`` must be sorted by position, then longest first."""

    def append_if_disjoint(acc: Column, span: Column) -> Column:
        last = element_at(acc, -1)
        is_disjoint = (span["run"] > last["run"]) | (
            span["start"] >= last["start"] - last["shortness"]
        )
        return when(is_disjoint, concat(acc, array(span))).otherwise(acc)

    return aggregate(spans, F.slice(spans, 1, 1), append_if_disjoint)
