"""Sample a training mixture whose token distribution matches targets for several attributes at once.

Reweighting by source alone shifts the language distribution, and vice versa. Iterative proportional fitting (Deming
and Stephan, 1940) rescales weights to each margin in turn until all converge. It runs on a contingency table with one
row (cell) per observed attribute combination, so fitting never shuffles documents. If the cells fit in one task,
several sweeps run there in a single job. Larger tables are aggregated and rescaled with joins because of skew: one
language may account for most cells.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.llm.columns import (
    let,
    alias_columns,
    string_or_empty,
    with_struct_fields,
    words,
)
from ebbtide.llm.joins import left_join_lookup
from ebbtide.runtime import Workspace, stage

log = logging.getLogger(__name__)

_CELLS_PER_TASK = 1_000_000
_SWEEPS_PER_JOB = 5


@dataclass(frozen=True)
class TemperedTarget:
    """Target weights proportional to ``tokens ** exponent``: 1 preserves the corpus distribution, 0 is uniform."""

    exponent: float


Target = Mapping[str | None, float] | TemperedTarget

BALANCED_TARGETS: Mapping[str, Target] = {
    "source": TemperedTarget(0.5),
    "lang": TemperedTarget(0.7),
    "topic": TemperedTarget(0.7),
}


def with_tokens_and_topic(
    docs: DataFrame, num_topics: int = 8, min_word_length: int = 6
) -> DataFrame:
    """Add ``n_tokens`` (the word count) and a hash-based ``topic`` for unlabeled corpora.

    Long words are hashed into ``num_topics`` buckets. The topic is the text's most frequent bucket, with ties broken
    by the lowest index. This groups texts that use the same words heavily; it is not a semantic classifier. The
    topic is null if the text is null or has no long words.
    """

    def most_frequent_bucket(buckets: Column) -> Column:
        remaining_sizes = F.array(
            *(F.size(F.array_remove(buckets, bucket)) for bucket in range(num_topics))
        )
        return F.when(
            F.size(buckets) > 0,
            let(
                remaining_sizes,
                lambda sizes: F.array_position(sizes, F.array_min(sizes)) - 1,
            ),
        )

    def compute_features(tokens: Column) -> Column:
        long_words = F.filter(tokens, lambda word: F.length(word) >= min_word_length)
        topic = let(
            F.transform(
                long_words, lambda word: F.pmod(F.hash(word), F.lit(num_topics))
            ),
            most_frequent_bucket,
        )
        return F.struct(
            F.size(tokens).cast("long").alias("n_tokens"),
            topic.cast("int").alias("topic"),
        )

    return with_struct_fields(
        docs, let(words(string_or_empty("text")), compute_features)
    )


def with_sampling_decisions(
    docs: DataFrame,
    targets: Mapping[str, Target] = BALANCED_TARGETS,
    token_share: float = 0.5,
    seed: int = 42,
) -> DataFrame:
    """Add each document's calibrated sampling ``probability`` (see ``rake``) and a ``sampled`` flag.

    ``docs`` must contain ``doc_id``, ``n_tokens`` and the columns named in ``targets``. Sampling hashes the seed, ID
    and token count, so it is deterministic across partitionings and retries, and duplicate rows get the same result.
    A zero or null token count gives probability 0. ``docs`` is read twice; stage it if it is narrow.
    """
    cells = rake(docs, targets, token_share).select(*targets, "probability")
    probability = F.when(F.col("n_tokens") > 0, F.col("probability")).otherwise(0.0)
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "n_tokens"), 11) / 2**53
    )
    calibrated = left_join_lookup(docs, cells, list(targets), spread_by="doc_id")
    return calibrated.withColumns(
        {"probability": probability, "sampled": uniform_draw < probability}
    )


def rake(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    tolerance: float = 1e-4,
    max_sweeps: int = 50,
) -> DataFrame:
    """Return each cell's ``tokens`` and the sampling ``probability`` that meets every target in expectation.

    The sample contains ``token_share`` of all tokens. A target is either a mapping from stringified values to weights
    or a ``TemperedTarget``. Weights are normalized over the observed values, values without a weight are excluded,
    and null is treated as a regular value. Sampling is without replacement: an exhausted value or cell is included
    in full and its shortfall is redistributed. If targets conflict, fitting stops after ``max_sweeps`` and logs a
    warning with the remaining error.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError("Give at least one target, and a token_share in (0, 1]")
    margins = [f"margin_{i}" for i in range(len(targets))]
    token_counts = (
        docs.filter(F.col("n_tokens") > 0)
        .select(*targets, "n_tokens")
        .toDF(*margins, "tokens")
    )
    with Workspace(docs.sparkSession, "raking") as workspace:
        cells = workspace.stage(
            token_counts.groupBy(*margins).agg(F.sum("tokens").alias("tokens"))
        )
        n_cells, n_tokens = cells.agg(
            F.count("*"), F.zeroifnull(F.sum("tokens"))
        ).first()
        fitted = cells.withColumns(
            {"cell": F.xxhash64(*margins), "weight": F.lit(float(token_share))}
        )
        for margin, target in zip(margins, targets.values()):
            allocations = _allocate_token_budget(
                cells, margin, target, token_share * n_tokens
            )
            fitted = fitted.join(
                allocations, F.col(margin).eqNullSafe(F.col("value"))
            ).drop("value")
        fitted = workspace.stage(fitted)

        rescale_steps = [
            _make_rescale_step(margin, n_cells <= _CELLS_PER_TASK, workspace)
            for margin in margins
        ]
        for _ in range(math.ceil(max_sweeps / _SWEEPS_PER_JOB)):
            for _ in range(_SWEEPS_PER_JOB):
                fitted = fitted.withColumn("gap", F.lit(0.0))
                for rescale in rescale_steps:
                    fitted = rescale(fitted)
            fitted = workspace.stage(fitted)
            max_error = fitted.agg(F.zeroifnull(F.max("gap"))).first()[0]
            if max_error <= tolerance:
                break
        else:
            log.warning(
                "The mixture misses a target by %.2f%% after %d sweeps",
                100 * max_error,
                max_sweeps,
            )
        attributes = (
            F.col(margin).alias(name) for margin, name in zip(margins, targets)
        )
        return stage(
            fitted.select(
                *attributes,
                "tokens",
                F.least("weight", F.lit(1.0)).alias("probability"),
            )
        )


def _allocate_token_budget(
    cells: DataFrame, margin: str, target: Target, budget: float
) -> DataFrame:
    """Return the target token count for each ``value`` of one attribute, redistributing any shortfall."""
    values = cells.groupBy(F.col(margin).alias("value")).agg(
        F.sum("tokens").alias("tokens")
    )
    if isinstance(target, TemperedTarget):
        weighted = values.withColumn("share", F.pow("tokens", target.exponent))
    else:
        if any(share < 0 for share in target.values()):
            raise ValueError("A target weight cannot be negative")
        shares_json = json.dumps(
            [{"name": name, "share": share} for name, share in target.items()]
        )
        parsed = F.from_json(
            F.lit(shares_json), "array<struct<name string, share double>>"
        )
        target_shares = cells.sparkSession.range(1).select(F.inline(parsed))
        weighted = values.join(
            target_shares,
            F.col("value").cast("string").eqNullSafe(F.col("name")),
            "left",
        )
    share = F.zeroifnull("share")
    tokens = F.col("tokens")
    scale = 0.0
    while True:
        is_saturated = share * scale >= tokens
        saturated_tokens, unsaturated_share = weighted.agg(
            F.sum(F.when(is_saturated, tokens)), F.sum(F.when(~is_saturated, share))
        ).first()
        next_scale = (
            (budget - (saturated_tokens or 0)) / unsaturated_share
            if unsaturated_share
            else scale
        )
        if next_scale <= scale * (1 + 1e-9):
            return weighted.select(
                "value", F.least(share * scale, tokens).alias(f"{margin}_goal")
            )
        scale = next_scale


def _margin_totals() -> dict[str, Column]:
    """Return aggregates for saturated tokens, expected unsaturated tokens and the minimum saturated cell weight."""
    tokens, weight = F.col("tokens"), F.col("weight")
    return {
        "full": F.sum(F.when(weight >= 1, tokens).otherwise(0)),
        "open": F.sum(F.when(weight < 1, tokens * weight).otherwise(0.0)),
        "least_full": F.min(F.when(weight >= 1, weight)),
    }


def _correction_factor(target_tokens: Column) -> Column:
    """Return the weight multiplier that moves a value toward its target token count without overshooting.

    Saturated cells contribute a fixed amount until their weight drops below 1, so unsaturated cells must absorb the
    whole difference. The factor is clamped to within 2x of the raw ratio; otherwise conflicting targets would
    overflow the weights.
    """
    raw_ratio = F.coalesce(
        F.try_divide(target_tokens, F.col("full") + F.col("open")), F.lit(1.0)
    )
    unsaturated_ratio = F.coalesce(
        F.try_divide(target_tokens - F.col("full"), "open"), raw_ratio
    )
    downscale_factor = F.least(
        raw_ratio, F.greatest(unsaturated_ratio, 1 / F.col("least_full"), raw_ratio / 2)
    )
    return F.when(
        raw_ratio >= 1, F.least(F.greatest(unsaturated_ratio, raw_ratio), 2 * raw_ratio)
    ).otherwise(downscale_factor)


def _make_rescale_step(
    margin: str, fits_one_task: bool, workspace: Workspace
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that fits cell weights to one margin and tracks the maximum relative error in ``gap``."""
    totals = _margin_totals()
    target_tokens = F.col(f"{margin}_goal")
    window_totals = {
        name: total.over(Window.partitionBy(margin)) for name, total in totals.items()
    }
    relative_error = F.abs(
        F.try_divide(target_tokens, F.col("full") + F.col("open")) - 1
    )
    updates = {
        "weight": F.col("weight") * _correction_factor(target_tokens),
        "gap": F.greatest("gap", relative_error),
    }

    def rescale(cells: DataFrame) -> DataFrame:
        if fits_one_task:
            with_totals = cells.coalesce(1).withColumns(window_totals)
        else:
            cells = workspace.stage(cells)
            with_totals = left_join_lookup(
                cells,
                workspace.stage(cells.groupBy(margin).agg(*alias_columns(totals))),
                [margin],
                spread_by="cell",
            )
        return with_totals.withColumns(updates).drop(*totals)

    return rescale
