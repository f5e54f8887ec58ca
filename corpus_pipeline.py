"""Build a training mixture from raw documents: filter, deduplicate, decontaminate, redact and sample.

Every stage takes ``(spark, docs, sf_dir)`` and returns the columns of the documents table. Extra columns are dropped
regardless of name, and empty input produces empty output. ``sf_dir`` is the directory of the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.decontamination import drop_contaminated
from ebbtide.llm.jaccard_join import drop_near_duplicates
from ebbtide.llm.mixing import with_sampling_decisions, with_tokens_and_topic
from ebbtide.llm.quality import with_host_verdicts, with_quality_signals
from ebbtide.llm.queries import corpus_table
from ebbtide.llm.secret_scan import redact_secrets
from ebbtide.runtime import Workspace, stage

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and all documents from sources where most fail.

    Null and empty texts fail. Documents without a source are evaluated individually. Duplicate rows get the same result.
    """
    evaluated_df = with_host_verdicts(
        with_quality_signals(docs.select(*DOCUMENT_COLUMNS))
    )
    return evaluated_df.filter("kept").select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using a Jaccard threshold of 0.8 over five-word shingles.

    Duplicate rows are reduced to one. Null and empty texts never match and are all kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing 80% or more of a benchmark item's shingles. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), corpus_table(spark, sf_dir, "benchmark")
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, except widely copied examples, and update ``n_chars`` for changed texts. No rows are dropped."""
    redacted_df = redact_secrets(
        docs.select(*DOCUMENT_COLUMNS, F.xxhash64("text").alias("before"))
    )
    n_chars = F.when(F.xxhash64("text") != F.col("before"), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing across sources, languages and topics.

    A null source or language forms its own group. Texts without words are dropped, and duplicate rows get the same
    sampling decision.
    """
    decisions_df = with_sampling_decisions(
        with_tokens_and_topic(docs.select(*DOCUMENT_COLUMNS))
    )
    return decisions_df.filter("sampled").select(*DOCUMENT_COLUMNS)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_credentials),
    ("mixing", sample_mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet."""
    docs = corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_transform) = STAGES
    with Workspace(spark, "corpus") as workspace:
        for _, transform in upstream_stages:
            docs = workspace.stage(transform(spark, docs, sf_dir))
        return stage(final_transform(spark, docs, sf_dir))
