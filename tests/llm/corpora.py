"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.operators.frames import create_local_dataframe

EDGE_CASE_TEXTS = [None, "", " \t\r\n\v\f", "one", "Éa\xa0b \N{GRINNING FACE} Ü\x00x"]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row key found spread count block host hash item items digest node cell weight tokens value text_hash "
    "is_first n_items secrets candidates payload sha1 shards phrases before _salt a.b"
).split()


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def make_docs(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def make_docs_with_source(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(
        spark, rows, "doc_id long, text string, source string"
    )


def make_pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, "page_id long, url string, html string")


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names could collide with the operators' internal columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*INTERNAL_COLUMN_NAMES, *extra_names)}
    )


def assert_extra_columns_preserved(
    rows: Iterable[dict], *overwritten_columns: str
) -> None:
    assert {
        row[name]
        for row in rows
        for name in INTERNAL_COLUMN_NAMES
        if name not in overwritten_columns
    } == {"extra"}
