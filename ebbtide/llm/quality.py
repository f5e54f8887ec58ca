"""Rule-based document quality filtering, and host blocking based on document failure rates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.columns import (
    let,
    string_or_empty,
    phrase,
    sliding_windows,
    with_struct_fields,
    words,
)
from ebbtide.llm.joins import left_join_lookup
from ebbtide.runtime import stage

REPEAT_WINDOW = 8
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Integer percentages avoid rounding errors, so a document exactly at a limit passes."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 25
    max_duplicate_line_percent: int = 30
    tolerated_duplicate_lines: int = 2


def with_quality_signals(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality signals and rule failure flags to each document, without a shuffle.

    ``n_words``, ``word_chars``  word count (split on ASCII whitespace) and total word length in code points
    ``n_symbols``                number of characters from ``#*$%&|<>``
    ``n_lines``, ``n_dup_lines`` number of non-blank lines, and how many duplicate an earlier line
    ``n_repeat_words``           number of words covered by any 8-gram that occurs more than once in the text
    ``base_failed``              too few words, or too many repeated words
    ``failed``                   ``base_failed``, or too many symbols or duplicate lines

    Null or empty text has 0 for every count and so fails the minimum word count.
    """
    text = string_or_empty("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))
    signals = with_struct_fields(
        docs,
        let(
            words(text),
            lambda tokens: let(
                lines,
                lambda nonblank_lines: _compute_signals(text, tokens, nonblank_lines),
            ),
        ),
    )

    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * F.col(count_col) > percent * F.col(total_col)

    base_failed = (F.col("n_words") < rules.min_words) | exceeds_percent(
        "n_repeat_words", rules.max_repeat_percent, "n_words"
    )
    too_many_symbols = exceeds_percent(
        "n_symbols", rules.max_symbols_per_100_words, "n_words"
    )
    too_many_duplicates = exceeds_percent(
        "n_dup_lines", rules.max_duplicate_line_percent, "n_lines"
    )
    too_many_duplicates &= F.col("n_dup_lines") > rules.tolerated_duplicate_lines
    return signals.withColumns(
        {
            "base_failed": base_failed,
            "failed": base_failed | too_many_symbols | too_many_duplicates,
        }
    )


def with_host_verdicts(
    signals: DataFrame, host: Column | str = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Add ``host_failure_rate``, ``host_blocked`` and ``kept`` to the result of ``with_quality_signals``.

    A document is kept if it passes every rule and its host's smoothed failure rate is at most ``max_failure_rate``.
    Documents with a null host have no host rate, so only the document rules apply. Duplicate rows count separately.

    ``signals`` is read twice. Stage it if it is narrow; if it includes the text, recomputing is cheaper than staging.
    """
    host = F.col(host) if isinstance(host, str) else host
    rates = host_failure_rates(signals, host).select("host", "host_failure_rate")
    is_blocked = F.coalesce(F.col("host_failure_rate") > max_failure_rate, F.lit(False))
    with_rates = left_join_lookup(signals, rates, {"host": host}, spread_by="doc_id")
    return with_rates.withColumns(
        {"host_blocked": is_blocked, "kept": ~F.col("failed") & ~is_blocked}
    )


def host_failure_rates(signals: DataFrame, host: Column) -> DataFrame:
    """Return ``n_docs``, ``n_failed`` and the posterior mean ``host_failure_rate`` for each ``host``.

    The prior is fitted to all hosts (empirical Bayes), so small hosts shrink toward the global mean while large
    hosts stay close to their observed rate.
    """
    docs_with_host = signals.select(host.alias("host"), "failed").filter(
        F.col("host").isNotNull()
    )
    host_counts = stage(
        docs_with_host.groupBy("host").agg(
            F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed")
        )
    )
    alpha, beta = fit_beta_prior(host_counts)
    return host_counts.withColumn(
        "host_failure_rate",
        (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta),
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates using Kleinman's (1973) method of moments for unequal sample sizes.

    The prior strength is clamped between two documents (as in a uniform prior) and the corpus size. The minimum is
    used when between-host variance cannot be estimated: one host, one document per host, or all outcomes identical.
    """
    doc_count = F.col("n_docs").cast("double")
    failed_count = F.col("n_failed").cast("double")
    moments = host_counts.agg(
        F.count("*"),
        F.sum(doc_count),
        F.sum(failed_count),
        F.sum(doc_count * doc_count),
        F.sum(failed_count * failed_count / doc_count),
    )
    n_hosts, n_docs, n_failed, squared_sizes, squared_rates = moments.first()
    if not n_hosts:
        return 1.0, 1.0
    mean, strength = n_failed / n_docs, 2.0
    denominator = n_docs - squared_sizes / n_docs - (n_hosts - 1)
    if 1 < n_hosts < n_docs and 0 < mean < 1:
        chi_squared = (squared_rates - n_docs * mean**2) / (mean * (1 - mean))
        correlation = (chi_squared - (n_hosts - 1)) / denominator
        strength = max(strength, 1 / max(correlation, 1 / (n_docs + 1)) - 1)
    return mean * strength, (1 - mean) * strength


def _compute_signals(text: Column, tokens: Column, lines: Column) -> Column:
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.array_join(tokens, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(tokens),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A cheap hash check rules out most texts. For the rest, n-grams are sorted so that duplicates are adjacent.
    """
    may_repeat = (
        F.size(F.array_distinct(sliding_windows(tokens, REPEAT_WINDOW, F.xxhash64)))
        <= F.size(tokens) - REPEAT_WINDOW
    )
    indexed_ngrams = F.transform(
        sliding_windows(tokens, REPEAT_WINDOW, phrase),
        lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start")),
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            )
            return entry["window"].eqNullSafe(prev_ngram) | entry["window"].eqNullSafe(
                next_ngram
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return F.when(
        may_repeat,
        let(
            let(F.sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        ),
    ).otherwise(0)
