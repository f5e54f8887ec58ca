"""Detect credentials and distinguish live secrets from examples by how many owners in the corpus share them.

A key found under many unrelated owners is assumed to be copied from documentation. A key with a single owner is
probably real, however many repositories contain it. Only candidate hashes are shuffled or stored, never plaintext.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.llm.columns import (
    document_key,
    let,
    alias_columns,
    string_or_empty,
    unique_column_name,
)
from ebbtide.llm.joins import left_join_lookup
from ebbtide.runtime import Workspace, stage


@dataclass(frozen=True)
class Detector:
    """A regex detector using leftmost, non-overlapping matches. ``group`` captures the secret and must end the match.

    Secrets shorter than ``min_length`` are dropped. Matches from a ``tentative`` detector are reported only if
    they are classified as live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    tentative: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
    Detector(
        "opaque",
        r"(?<![\w-])(?=[\w-]{20})(?=[\w-]*\d)(?=[\w-]*[a-z])(?=[\w-]+[A-Z])[\w-]+",
        tentative=True,
    ),
    Detector("login", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 1, 6, tentative=True),
    Detector(
        "pem",
        r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]++)(?=-----END)",
        1,
        40,
        tentative=True,
    ),
)

# Common placeholders used instead of real secrets.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxxx|1234567"
)


@dataclass(frozen=True)
class OwnershipConfig:
    """Document ownership columns, and the minimum owner and repository counts to classify a secret as an example."""

    owner: str = "source"
    repository: str = "doc_id"
    min_owners: int = 3
    min_repositories: int = 5


def with_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    detectors: Sequence[Detector] = DETECTORS,
    output: str = "secrets",
) -> DataFrame:
    """Add an array of the secrets detected in each text, sorted by start offset and then by detector.

    Each entry has the match's ``start`` and ``end`` (zero-based code point offsets, end exclusive), the offset
    ``secret_start`` of the secret itself, its ``kind``, its corpus-wide ``n_owners`` and ``n_repositories``, and a
    ``verdict``: ``example`` if widely copied, else ``live`` if it looks random, else ``weak``. Matches of different
    kinds may overlap.

    Null text yields an empty array. Null counts as one distinct owner, and as one distinct repository per owner.
    Duplicate rows get identical results and do not increase the owner or repository counts.
    """
    doc_key = document_key()
    with Workspace(docs.sparkSession, "secrets") as workspace:
        candidates = workspace.stage(_find_candidates(docs, ownership, detectors))
        with_counts = left_join_lookup(
            candidates,
            workspace.stage(ownership_frequency(candidates)),
            ["secret_hash"],
            spread_by="doc_id",
        )
        is_example = (F.col("n_owners") >= ownership.min_owners) & (
            F.col("n_repositories") >= ownership.min_repositories
        )
        verdict = (
            F.when(is_example, "example")
            .when(F.col("looks_live"), "live")
            .otherwise("weak")
        )
        findings = with_counts.withColumn("verdict", verdict).filter(
            ~F.col("tentative") | (F.col("verdict") == "live")
        )
        entry = F.struct(
            "start",
            "detector",
            "end",
            "secret_start",
            "kind",
            "n_owners",
            "n_repositories",
            "verdict",
        )
        entries = F.transform(
            F.sort_array(F.collect_set(entry)),
            lambda finding: finding.dropFields("detector"),
        )
        secrets_by_doc = stage(findings.groupBy(*doc_key).agg(entries.alias(output)))
    return left_join_lookup(
        docs, secrets_by_doc, doc_key, spread_by="doc_id"
    ).withColumn(output, F.coalesce(output, F.array()))


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    marker: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret not classified as an example with ``marker``, preserving all rows of ``docs``.

    Overlapping secrets are replaced by a single marker. Texts with nothing to redact, including nulls, are unchanged.
    """
    secrets_col = unique_column_name(docs, "secrets")
    to_redact = F.filter(secrets_col, lambda secret: secret["verdict"] != "example")
    segments = let(
        F.split("text", ""),
        lambda characters: let(
            _merged_span_boundaries(to_redact),
            lambda boundaries: _split_around_spans(characters, boundaries),
        ),
    )
    redacted = F.when(F.size(to_redact) > 0, F.array_join(segments, marker)).otherwise(
        F.col("text")
    )
    return (
        with_secrets(docs, ownership, output=secrets_col)
        .withColumn("text", redacted)
        .drop(secrets_col)
    )


def ownership_frequency(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per ``secret_hash``, with partial aggregation before every shuffle."""
    locations = candidates.select("secret_hash", "owner", "repository").distinct()
    repos_per_owner = locations.groupBy("secret_hash", "owner").count()
    return repos_per_owner.groupBy("secret_hash").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )


def _find_candidates(
    docs: DataFrame, ownership: OwnershipConfig, detectors: Sequence[Detector]
) -> DataFrame:
    """Return one row per match. Spark exposes no match offsets, so they are running sums of gap and match lengths."""
    location_cols = document_key() | {
        "owner": F.col(ownership.owner),
        "repository": F.col(ownership.repository),
    }
    detector_results = [
        F.struct(
            F.lit(i).alias("detector"),
            *(
                F.lit(getattr(detector, field)).alias(field)
                for field in ("kind", "min_length", "tentative")
            ),
            _extract_matches(string_or_empty("text"), detector).alias("matches"),
        )
        for i, detector in enumerate(detectors)
    ]
    secret = F.col("match.secret")
    matches = (
        docs.select(*alias_columns(location_cols), F.inline(F.array(*detector_results)))
        .select("*", F.posexplode("matches").alias("number", "match"))
        .select("*", "match.gap", "match.whole", F.length(secret).alias("length"))
        .withColumns(
            {
                "secret_hash": F.unhex(F.sha2(secret, 256)),
                "looks_live": _is_likely_live(secret),
            }
        )
        .drop("matches", "match")
        .distinct()
    )
    end_offset = F.sum(F.col("gap") + F.col("whole")).over(
        Window.partitionBy(*location_cols, "detector").orderBy("number")
    )
    start_offsets = {
        "start": F.col("end") - F.col("whole"),
        "secret_start": F.col("end") - F.col("length"),
    }
    spans = (
        matches.withColumn("end", end_offset)
        .withColumns(start_offsets)
        .filter(F.col("length") >= F.col("min_length"))
    )
    return spans.drop("gap", "whole", "number", "length", "min_length")


def _extract_matches(text: Column, detector: Detector) -> Column:
    """Return each match's ``secret``, full length (``whole``) and preceding ``gap`` length, or null if none match."""

    def extract_group(group: int) -> Column:
        return F.regexp_extract_all(text, F.lit(detector.pattern), group)

    def build_match_structs(full_matches: Column) -> Column:
        gaps = F.slice(F.split(text, detector.pattern), 1, F.size(full_matches))
        match_structs = F.arrays_zip(
            F.transform(gaps, _length),
            F.transform(full_matches, _length),
            extract_group(detector.group),
        )
        return F.when(
            F.size(full_matches) > 0,
            match_structs.cast("array<struct<gap int, whole int, secret string>>"),
        )

    return let(extract_group(0), build_match_structs)


def _length(text: Column) -> Column:
    return F.length(text)


def _is_likely_live(secret: Column) -> Column:
    has_diverse_chars = F.size(F.array_distinct(F.split(secret, ""))) >= F.least(
        F.length(secret) / 2, F.lit(8)
    )
    return (
        has_diverse_chars
        & secret.rlike(r"\d|[a-z][A-Z]|^[A-Z]{20}")
        & ~secret.rlike(_PLACEHOLDER_PATTERN)
    )


def _merged_span_boundaries(spans: Column) -> Column:
    """Merge overlapping or adjacent secret spans and return their start and end offsets as a flat sorted array."""
    positions, shifted_positions = (
        F.flatten(
            F.transform(
                spans,
                lambda span: F.sequence(
                    span["secret_start"] + shift, span["end"] + shift - 1
                ),
            )
        )
        for shift in (0, 1)
    )
    return F.sort_array(
        F.concat(
            F.array_except(positions, shifted_positions),
            F.array_except(shifted_positions, positions),
        )
    ).cast("array<int>")


def _split_around_spans(characters: Column, boundaries: Column) -> Column:
    """Return the text segments before, between and after the spans.

    Indexes a character array because ``substr`` would rescan from the start of the text for every segment.
    """

    def extract_segment(i: Column) -> Column:
        start = F.zeroifnull(F.get(boundaries, 2 * i - 1))
        end = F.coalesce(F.get(boundaries, 2 * i), F.size(characters))
        segment_chars = F.transform(
            F.sequence(start, end - 1), lambda position: F.get(characters, position)
        )
        return F.when(start < end, F.array_join(segment_chars, "")).otherwise("")

    return F.transform(
        F.sequence(F.lit(0), (F.size(boundaries) / 2).cast("int")), extract_segment
    )
