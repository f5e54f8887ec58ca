"""URL allowlist and blocklist matching that uses a Bloom filter cascade to avoid joining or shuffling pages."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.bloom_cascade import MAX_CASCADE_BYTES, BloomCascade
from ebbtide.llm.columns import (
    string_or_empty,
    unique_column_name,
    url_host,
    url_path,
    with_struct_fields,
)
from ebbtide.runtime import collect_at_most

_VERDICTS = ("allow", "block")
_MAX_RULE_SHAPES = 100_000


def with_url_verdicts(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    error_rate: float = 2**-7,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has a ``verdict`` (allow or block), a ``host`` and a ``path``, which is empty, null or starts with a
    slash. A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest match
    takes precedence; ties are broken by the longer host, then by block over allow. If no rule matches, ``rule`` is
    null and the verdict is ``default``. This includes null URLs and URLs without ``://``, whose host and path are
    empty. Duplicate rows and rules do not affect verdicts. Verdicts are exact for any ``error_rate``, which only
    trades off the number of cascade levels against their size.
    """
    if default not in _VERDICTS:
        raise ValueError(f"default must be one of {_VERDICTS}")
    rules = _validate_rules(rules)
    shapes = rules.select(F.size(F.split("host", r"\.")), F.length("path")).distinct()
    shapes = collect_at_most(
        shapes, _MAX_RULE_SHAPES, "combinations of host depth and path length"
    )

    url = string_or_empty("url")
    temp_col = unique_column_name(pages, "candidates")
    parsed = with_struct_fields(
        pages, F.struct(url_host(url).alias("host"), url_path(url).alias("path"))
    )
    candidates = _candidate_rules(
        sorted({shape[0] for shape in shapes}), sorted({shape[1] for shape in shapes})
    )
    parsed = with_struct_fields(parsed, F.struct(candidates.alias(temp_col)))
    keys = F.transform(
        temp_col, lambda candidate: _rule_key(candidate["verdict"], candidate["rule"])
    )

    rule_keys = rules.select(
        _rule_key(F.col("verdict"), F.concat("host", "path")).alias("key")
    )
    cascade = BloomCascade.build(
        rule_keys, parsed.select(F.explode(keys).alias("key")), error_rate, max_bytes
    )

    matches = F.zip_with(
        temp_col,
        cascade.flags(pages.sparkSession, keys),
        lambda rule, is_match: F.when(is_match, rule),
    )
    best_match = F.col(temp_col)
    with_best_match = parsed.withColumn(temp_col, F.array_max(matches))
    verdict = F.coalesce(best_match["verdict"], F.lit(default))
    return with_best_match.withColumns(
        {"rule": best_match["rule"], "verdict": verdict}
    ).drop(temp_col)


def _validate_rules(rules: DataFrame) -> DataFrame:
    host = F.translate(string_or_empty("host"), ascii_uppercase, ascii_lowercase)
    rules = rules.select(
        string_or_empty("verdict").alias("verdict"),
        host.alias("host"),
        string_or_empty("path").alias("path"),
    )
    is_valid = (
        F.col("verdict").isin(*_VERDICTS)
        & F.col("host").rlike(r"\A[^/]+\z")
        & F.col("path").rlike(r"\A(/|\z)")
    )
    if invalid_rule := rules.filter(~is_valid).first():
        raise ValueError(f"Not a URL rule: {invalid_rule}")
    return rules


def _rule_key(verdict: Column, rule: Column) -> Column:
    return F.concat_ws(" ", verdict, rule)


def _candidate_rules(host_depths: Sequence[int], path_lengths: Sequence[int]) -> Column:
    """Build the row's candidate rules for these host depths and path lengths, as structs that sort by precedence."""

    def filter_at_most(values: Sequence[int], limit: Column) -> Column:
        return F.filter(
            F.lit(list(values)).cast("array<int>"), lambda value: value <= limit
        )

    def build_candidate(host: Column, path: Column, verdict: str) -> Column:
        rule = F.concat(host, path)
        lengths = F.length(rule).alias("length"), F.length(host).alias("host_length")
        return F.struct(*lengths, F.lit(verdict).alias("verdict"), rule.alias("rule"))

    hosts = F.transform(
        filter_at_most(host_depths, F.size(F.split("host", r"\."))),
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    paths = F.transform(
        filter_at_most(path_lengths, F.length("path")),
        lambda length: F.substr("path", F.lit(1), length),
    )

    def build_host_candidates(host: Column) -> Column:
        return F.flatten(
            F.transform(
                paths,
                lambda path: F.array(
                    *(build_candidate(host, path, verdict) for verdict in _VERDICTS)
                ),
            )
        )

    return F.flatten(F.transform(hosts, build_host_candidates))
