"""Predefined queries that take ``(spark, data_dir)`` and apply one operator to a full table in that directory.

``documents.parquet``  doc_id, text, lang, source, n_chars
``pages.parquet``      page_id, url, html
``benchmark.parquet``  item_id, text
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.decontamination import find_contamination
from ebbtide.llm.jaccard_join import JaccardJoin, similarity_groups
from ebbtide.llm.language_model import score_documents
from ebbtide.llm.main_text import extract_main_text
from ebbtide.llm.mixing import with_sampling_decisions, with_tokens_and_topic
from ebbtide.llm.quality import with_host_verdicts, with_quality_signals
from ebbtide.llm.secret_scan import with_secrets
from ebbtide.llm.substring_dedup import deduplicate_substrings
from ebbtide.llm.url_filter import with_url_verdicts
from ebbtide.llm.warc import (
    normalise_archives,
    read_indexed_records,
    resolve_revisits,
    write_archives,
)
from ebbtide.operators.frames import create_local_dataframe
from ebbtide.runtime import Workspace, stage

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict for each page URL and the matching rule from ``URL_RULES``."""
    rules = create_local_dataframe(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    verdicts = with_url_verdicts(corpus_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans and its live and example counts, using ``source`` as the owner."""
    high_confidence_kinds = ("assign", "access", "hex")

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return with_secrets(corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        F.sha2(format_spans(filter_secrets("kind", *high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        *(
            F.size(filter_secrets("verdict", verdict))
            .cast("long")
            .alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and edge count (Jaccard threshold 0.9, three-word shingles)."""
    docs = corpus_table(spark, data_dir, "documents")
    return similarity_groups(docs, JaccardJoin(width=3, threshold=0.9)).drop(
        "text_hash"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    docs, benchmark = (
        corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).drop("text_hash")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, removing the host's template and other boilerplate."""
    texts = extract_main_text(corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the document-level and source-level filters."""
    signals = with_quality_signals(
        corpus_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdict_cols = ("base_failed", "kept", "host_failure_rate", "host_blocked")
    return with_host_verdicts(stage(signals.drop("text"))).select(
        "doc_id", *count_cols, *verdict_cols
    )


def calibrated_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampling probabilities and decisions for a 50% token sample rebalanced by source, language and topic."""
    features = with_tokens_and_topic(corpus_table(spark, data_dir, "documents"))
    return with_sampling_decisions(
        stage(features.select("doc_id", "source", "lang", "topic", "n_tokens"))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, normalise them, and read each page's record metadata back through the index."""
    with Workspace(spark, "archives") as workspace:
        monolithic_archives = write_archives(
            corpus_table(spark, data_dir, "pages"), workspace.new_folder()
        )
        index = normalise_archives(monolithic_archives, workspace.new_folder())
        captures = resolve_revisits(read_indexed_records(index))
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes and return per-document removal counts and a hash of the remaining text."""
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicate_substrings(corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model trained on 90% of the documents."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_documents(corpus_table(spark, data_dir, "documents"), is_held_out)
