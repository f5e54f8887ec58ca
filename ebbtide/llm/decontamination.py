"""Detect benchmark items in training documents using size-partitioned MinHash containment search.

A 30-shingle item inside a 30,000-shingle document has a Jaccard similarity of 0.001, too low to detect with a
signature of practical length. The sketches are therefore one-sided (Broder, 1997): each of an item's smallest hashes
appears in the document with probability equal to the containment, regardless of document length.

As in LSH Ensemble (Zhu et al., 2016), sets are partitioned by size and each partition is tuned to its upper bound.
Here the bound determines the sketch length, which exceeds the number of shingles allowed to be missing from a match,
so there are no false negatives. Candidates are then verified against the actual shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.columns import (
    document_key,
    let,
    alias_columns,
    string_or_empty,
    phrase,
    unique_column_name,
    sliding_windows,
)
from ebbtide.llm.joins import left_join_lookup, broadcast_if_small
from ebbtide.runtime import Workspace, stage

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A candidate must match at least this many hashes of a full-length sketch, so one common phrase is not enough.
_MIN_SKETCH_HITS = 3


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Find all pairs of document and benchmark item (``item_id``, ``text``) with containment of at least ``threshold``.

    Containment is the fraction of the item's distinct shingles found in the document. Shingles are ``width`` words,
    ignoring case and punctuation; shorter items must match in full. Texts that are null or have no words never match.
    Duplicate rows on either side produce a single row, and null IDs are treated as regular values.

    Returns ``doc_id``, ``text_hash``, ``item_id``, ``n_item_shingles``, ``n_shared`` and ``containment``.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive and threshold in (0, 1]")
    min_ratio = Fraction(threshold).limit_denominator(10_000)
    doc_key = document_key()
    with Workspace(docs.sparkSession, "decontamination") as workspace:
        items = workspace.stage(_sketch_benchmark_items(benchmark, width, min_ratio))
        widths, max_hash = items.agg(
            F.collect_set("width"), F.max(F.array_max("sketch"))
        ).first()
        texts, widths = docs.select("doc_id", "text"), sorted(widths) or [width]

        candidates = workspace.stage(_find_candidates(texts, items, widths, max_hash))
        pairs = (
            left_join_lookup(texts, candidates, doc_key, spread_by="doc_id")
            .filter(F.col("items").isNotNull())
            .select(
                *alias_columns(doc_key),
                "items",
                _shingles(widths, phrase).alias("found"),
            )
            .select(*doc_key, "found", F.explode("items").alias("item"))
        )
        pairs = left_join_lookup(
            pairs,
            items.select("item", "item_id", "shingles", "min_shared"),
            ["item"],
            spread_by="doc_id",
        )
        overlap_counts = pairs.select(
            *doc_key,
            "item_id",
            "min_shared",
            F.size("shingles").cast("long").alias("n_item_shingles"),
            F.size(F.array_intersect("found", "shingles"))
            .cast("long")
            .alias("n_shared"),
        )
        matches = (
            overlap_counts.filter(F.col("n_shared") >= F.col("min_shared"))
            .drop("min_shared")
            .distinct()
        )
        return stage(
            matches.withColumn(
                "containment", F.col("n_shared") / F.col("n_item_shingles")
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination`` and return the rest unchanged."""
    doc_key = document_key()
    count_col = unique_column_name(docs, "n_items")
    matches = (
        find_contamination(docs, benchmark, width, threshold)
        .groupBy(*doc_key)
        .agg(F.count("*").alias(count_col))
    )
    return (
        left_join_lookup(docs, stage(matches), doc_key, spread_by="doc_id")
        .filter(F.col(count_col).isNull())
        .drop(count_col)
    )


def _words() -> Column:
    return F.regexp_extract_all(
        F.lower(string_or_empty("text")), F.lit(_WORD_PATTERN), 0
    )


def _shingles(widths: Sequence[int], combine: Callable[..., Column]) -> Column:
    return let(
        _words(),
        lambda tokens: F.concat(
            *(sliding_windows(tokens, width, combine) for width in widths)
        ),
    )


def _sketch_benchmark_items(
    benchmark: DataFrame, width: int, min_ratio: Fraction
) -> DataFrame:
    """Compute each item's ``shingles`` and MinHash ``sketch``, and the minimum overlap a match needs with each."""

    def distinct_shingles(combine: Callable[..., Column]) -> Column:
        cases = (
            F.when(F.col("width") == n, _shingles([n], combine))
            for n in range(1, width + 1)
        )
        return F.array_distinct(F.coalesce(*cases))

    def max_missing(size: Column) -> Column:
        return F.floor(
            size.cast("long")
            * (min_ratio.denominator - min_ratio.numerator)
            / min_ratio.denominator
        ).cast("int")

    size = F.size("shingles")
    # Partition p holds the items with 2^(p-1) to 2^p - 1 shingles.
    partition = F.length(F.bin(size))
    max_size = F.pow(2, "partition") - 1
    return (
        benchmark.select("item_id", "text")
        .distinct()
        .withColumn("width", F.least(F.size(_words()), F.lit(width)))
        .filter(F.col("width") > 0)
        .withColumns(
            {
                "shingles": distinct_shingles(phrase),
                "hashes": F.sort_array(distinct_shingles(F.xxhash64)),
            }
        )
        .withColumn("partition", partition)
        .withColumn(
            "sketch", F.slice("hashes", 1, max_missing(max_size) + _MIN_SKETCH_HITS)
        )
        .withColumns(
            {
                "min_shared": size - max_missing(size),
                "min_hits": F.size("sketch") - max_missing(size),
            }
        )
        .withColumn("item", F.monotonically_increasing_id())
        .drop("text", "hashes")
    )


def _find_candidates(
    texts: DataFrame, items: DataFrame, widths: Sequence[int], max_hash: int | None
) -> DataFrame:
    """Find each document's ``items`` with at least ``min_hits`` sketch hits. ``max_hash`` bounds all sketch hashes."""
    doc_key = document_key()
    inverted_index = items.select("item", "min_hits", F.explode("sketch").alias("hash"))
    # explode_outer prevents Catalyst from recomputing the shingles to filter out empty arrays.
    probes = texts.select(*alias_columns(doc_key), "text").select(
        *doc_key,
        F.explode_outer(F.array_distinct(_shingles(widths, F.xxhash64))).alias("hash"),
    )
    hits = probes.filter(F.col("hash") <= F.lit(max_hash)).join(
        broadcast_if_small(inverted_index), "hash"
    )
    candidates = (
        hits.groupBy(*doc_key, "item", "min_hits")
        .count()
        .filter(F.col("count") >= F.col("min_hits"))
    )
    return candidates.groupBy(*doc_key).agg(F.collect_list("item").alias("items"))
