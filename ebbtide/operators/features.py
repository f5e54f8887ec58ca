"""Build a wide table of behavioural features with one row per user.

Features are built in two steps. ``summarize_events`` aggregates events into counts, sums and min/max values that
can be merged across periods, deliveries or micro-batches. ``compute_behaviour_features`` then derives means,
ratios and day spans as of a given time.

Events are stored by time, so a scan task sees most users only once or twice and map-side aggregation would only
widen the rows. Instead, narrow rows are shuffled first and aggregated into partial summaries of bounded size: a
typical user's full history, or one salt bucket of a hot user's. Even an account with a third of all traffic cannot
overload a task. Task count grows with event volume while task size does not, and only hot users need a final merge.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ebbtide.defaults import CHANNELS, EVENT_TYPES, LABEL, USER
from ebbtide.functions.sql import array_of, identifier, literal
from ebbtide.functions.text import escape_name, unescape_name
from ebbtide.functions.tiers import encode_subscription
from ebbtide.functions.times import timestamp_literal, full_days_between
from ebbtide.operators.frames import (
    repartition_by_row_count,
    create_local_dataframe,
    union_all,
)
from ebbtide.runtime import collect_at_most, stage

# Maps each distinct-count column to the observation flag it counts.
DISTINCT_COUNTS = {
    "unique_pages": "seen_page",
    "unique_devices": "seen_device",
    "days_active": "seen_date",
}

# Each event type adds two columns and each channel adds one. Much higher cardinality suggests IDs, not categories.
MAX_CATEGORIES = 10_000

# Columns that may be numeric but must never be used as model inputs.
NON_FEATURE_COLUMNS = frozenset(
    {USER, LABEL, "cluster", "fold", "churn_prediction", "churn_probability"}
)

_DISTINCT_VALUE_EXPRS = {
    "seen_page": "page",
    "seen_device": "device",
    "seen_date": "date(event_timestamp)",
}
_MERGE_FUNCTIONS = {
    "max_session_duration": F.max,
    "first_event": F.min,
    "last_event": F.max,
}
_AGG_INPUT_COLUMNS = (
    "_event_type",
    "_channel",
    "session_duration_s",
    "pages_viewed",
    "revenue",
    "event_timestamp",
)
# Up to this many categories, conditional aggregation is cheaper than shuffling counts by category.
_MAX_INLINE_CATEGORIES = 32
# Users with more events than this are salted into enough buckets to balance the load across tasks.
_MAX_PART_EVENTS = 10_000
_MIN_SPLIT_PARTS = 1024
# Length of a hex-encoded SHA-256 digest. Shorter values cannot collide with a digest.
_DIGEST_BYTES = 64


@dataclass(frozen=True)
class Categories:
    """The event types and channels that get feature columns, in column order."""

    event_types: tuple[str, ...] = EVENT_TYPES
    channels: tuple[str, ...] = CHANNELS

    @classmethod
    def counted_by(cls, input_cols: Sequence[str]) -> Categories:
        """Infer the categories from a model's input columns so that its features can be rebuilt."""

        def parse_categories(prefix: str) -> tuple[str, ...]:
            return tuple(
                unescape_name(name.removeprefix(prefix))
                for name in input_cols
                if name.startswith(prefix)
            )

        return cls(
            event_types=parse_categories("count_"),
            channels=parse_categories("channel_"),
        )


CATEGORIES = Categories()


def discover_categories(
    events: DataFrame, max_categories: int = MAX_CATEGORIES
) -> Categories:
    """Return the sorted event types and channels of identified users. Raise if they exceed ``max_categories``."""
    values = events.filter(F.isnotnull(USER)).unpivot(
        [], ["event_type", "channel"], "field", "value"
    )
    rows = collect_at_most(
        values.dropna().distinct(), max_categories, "event types and channels"
    )
    return Categories(
        event_types=tuple(
            sorted(row.value for row in rows if row.field == "event_type")
        ),
        channels=tuple(sorted(row.value for row in rows if row.field == "channel")),
    )


def with_category_codes(events: DataFrame, categories: Categories) -> DataFrame:
    """Add the integer codes ``_event_type`` and ``_channel``, which are cheaper to shuffle and compare than strings.

    Unknown values and null channels map to 0. Both codes are null for events without an ID, which are not counted.
    """
    positions = {
        field: F.array_position(
            array_of(map(literal, names)).cast("array<string>"), F.col(field)
        )
        for field, names in _get_values_to_encode(categories).items()
    }
    codes = {
        "_event_type": positions["event_type"],
        "_channel": F.zeroifnull(positions["channel"]),
    }
    return events.withColumns(
        {name: F.when(F.isnotnull("event_id"), code) for name, code in codes.items()}
    )


def _get_values_to_encode(categories: Categories) -> dict[str, Sequence[str]]:
    return {
        "event_type": ("purchase", *categories.event_types),
        "channel": categories.channels,
    }


def build_event_aggregates(categories: Categories) -> list[Column]:
    """Build the summary aggregates, excluding distinct counts, for the output of ``with_category_codes``.

    An all-null row does not affect any of the aggregates.
    """
    encoded_values = _get_values_to_encode(categories)

    def build_count_sql(field: str, value: str) -> str:
        # With count_if, Spark would project each predicate as an extra column on every event before sorting.
        return f"count(CASE WHEN _{field} = {encoded_values[field].index(value) + 1} THEN 1 END)"

    aggregates = {
        "total_events": "count(_channel)",
        "typed_events": "count(_event_type)",
        "purchases": build_count_sql("event_type", "purchase"),
        "revenue_sum": "sum(nanvl(revenue, 0))",
        "duration_count": "count(session_duration_s)",
        "duration_sum": "sum(session_duration_s)",
        "max_session_duration": "max(session_duration_s)",
        "pages_count": "count(pages_viewed)",
        "pages_sum": "sum(pages_viewed)",
        "hour_count": "count(event_timestamp)",
        "hour_sum": "sum(hour(event_timestamp))",
        "hour_square_sum": "sum(hour(event_timestamp) * hour(event_timestamp))",
        "first_event": "min(event_timestamp)",
        "last_event": "max(event_timestamp)",
        **{
            _category_column_name("count", name): build_count_sql("event_type", name)
            for name in categories.event_types
        },
        **{
            _category_column_name("channel", name): build_count_sql("channel", name)
            for name in categories.channels
        },
    }
    return [F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()]


def explode_observations(events: DataFrame) -> DataFrame:
    """Explode each event into page, device and date observations for stateful streaming deduplication.

    ``sighting`` is a one-digit type prefix followed by the value, or by its digest if the value is long.
    Null values are dropped.
    """
    value_exprs = "page", "device", "string(unix_date(date(event_timestamp)))"
    prefixed_exprs = (
        f"concat('{kind}', {_hash_if_long(expr)})"
        for kind, expr in enumerate(value_exprs)
    )
    return events.select(
        USER, F.explode(array_of(prefixed_exprs)).alias("sighting")
    ).dropna()


def _hash_if_long(expr: str) -> str:
    """Return SQL that replaces long strings with their SHA-256 digest, preserving distinctness."""
    return f"if(octet_length({expr}) < {_DIGEST_BYTES}, {expr}, sha2({expr}, 256))"


def flag_observations(df: DataFrame) -> DataFrame:
    """Set ``seen_page``, ``seen_device`` or ``seen_date`` to true by observation type, leaving the others null."""
    flags = (
        F.when(df.sighting.startswith(str(kind)), True).alias(name)
        for kind, name in enumerate(_DISTINCT_VALUE_EXPRS)
    )
    return df.select(USER, *flags)


def get_distinct_observations(partials: DataFrame) -> DataFrame:
    """Return each user's distinct pages, devices and dates from stored partial summaries, flagged by type.

    ``sighting`` is a fixed-length digest of the user and value. Only salted users need a shuffle to deduplicate.
    """
    arrays = partials.unpivot(
        [USER, "is_split"],
        [F.col(n).cast("array<string>") for n in _DISTINCT_VALUE_EXPRS],
        "kind",
        "values",
    )
    values = arrays.select(USER, "is_split", "kind", F.explode("values").alias("value"))
    observations = values.filter(~F.col("is_split")).union(
        values.filter("is_split").distinct()
    )
    digest = F.unhex(F.sha2(F.to_json(F.array(USER, "kind", "value")), 256)).substr(
        1, 16
    )
    flags = (
        F.when(F.col("kind") == name, True).alias(name)
        for name in _DISTINCT_VALUE_EXPRS
    )
    return observations.select(USER, digest.alias("sighting"), *flags)


def build_distinct_count_aggregates() -> list[Column]:
    """Build the aggregates that compute distinct counts from deduplicated, flagged observations."""
    return [F.count(flag_col).alias(name) for name, flag_col in DISTINCT_COUNTS.items()]


def summarize_events(
    events: DataFrame,
    categories: Categories = CATEGORIES,
    by: Sequence[str] = (),
    slice_by: str | None = None,
    store: Callable[[DataFrame], DataFrame] = stage,
) -> DataFrame:
    """Aggregate events into one row per identified user and combination of ``by``, partitioned by user.

    Events are scanned once, after an eager count by user ID that sizes the tasks and detects hot users. If there
    are any, the partial summaries are passed to ``store`` so that the hot users' rows can be merged separately.

    ``slice_by`` further splits each user's history into ordered slices. A page, device or date is counted only in
    the first slice that contains it, which makes distinct counts additive across slices.

    Long category lists are counted in a second, narrow scan whose per-event cost is independent of the list length.
    """
    skew_stats = _compute_skew_stats(events)
    slice_cols = [slice_by] if slice_by else []
    # Tasks are sized by row count, so hash long page and device values to bound row width. They are only counted.
    compact_events = events.withColumns(
        {name: F.expr(_hash_if_long(name)) for name in ("page", "device")}
    )
    partials = _with_distinct_counts(
        _aggregate_partials(compact_events, skew_stats, categories, by, slice_cols)
    )
    if skew_stats.parts_of_busy:
        summaries = repartition_by_row_count(
            _merge_partial_summaries(store(partials), by, slice_cols),
            skew_stats.events,
            [USER],
        )
    else:
        summaries = partials.drop("is_split", *_DISTINCT_VALUE_EXPRS)
    return _with_category_counts(
        summaries, events, categories, [USER, *by, *slice_cols]
    )


def compute_partial_summaries(
    events: DataFrame,
    categories: Categories = CATEGORIES,
    by: Sequence[str] = (),
    slice_by: str | None = None,
) -> DataFrame:
    """Aggregate disjoint subsets of each user's events, with ``seen_page``, ``seen_device`` and ``seen_date`` arrays.

    A subset is the user's full history unless ``is_split`` is true: hot users' events are salted into buckets by hash.
    """
    return _aggregate_partials(
        events,
        _compute_skew_stats(events),
        categories,
        by,
        [slice_by] if slice_by else [],
    )


def finalize_summaries(
    partials: DataFrame,
    events: DataFrame,
    categories: Categories,
    by: Sequence[str] = (),
    slice_by: str | None = None,
) -> DataFrame:
    """Build the same rows as ``summarize_events`` from the stored output of ``compute_partial_summaries``."""
    slice_cols = [slice_by] if slice_by else []
    summaries = _merge_partial_summaries(
        _with_distinct_counts(partials), by, slice_cols
    )
    return _with_category_counts(
        summaries, events, categories, [USER, *by, *slice_cols]
    )


class _SkewStats(NamedTuple):
    """The number of events with a user ID, and the number of salt buckets for each hot user."""

    events: int
    parts_of_busy: list[tuple[str, int]]


def _compute_skew_stats(events: DataFrame) -> _SkewStats:
    """Measure skew, collecting one row per user above ``_MAX_PART_EVENTS`` events and one for all other users."""
    user_counts = events.filter(F.isnotnull(USER)).groupBy(USER).count()
    rows = (
        user_counts.groupBy(F.when(F.col("count") > _MAX_PART_EVENTS, F.col(USER)))
        .sum("count")
        .collect()
    )
    hot_users = [
        (user, max(_MIN_SPLIT_PARTS, count // _MAX_PART_EVENTS))
        for user, count in rows
        if user is not None
    ]
    return _SkewStats(sum(count for _, count in rows), hot_users)


def _aggregate_partials(
    events: DataFrame,
    skew_stats: _SkewStats,
    categories: Categories,
    by: Sequence[str],
    slice_cols: Sequence[str],
) -> DataFrame:
    inline_categories = (
        categories if _can_inline_categories(categories) else Categories((), ())
    )
    events = with_category_codes(events.filter(F.isnotnull(USER)), inline_categories)
    partition_keys, is_split = [USER], F.lit(False)
    if skew_stats.parts_of_busy:
        schema = f"{events.select(USER).schema.toDDL()}, _parts bigint"
        hot_users = create_local_dataframe(
            events.sparkSession, skew_stats.parts_of_busy, schema
        )
        salt = F.pmod(
            F.xxhash64("event_id", "event_timestamp", "page", "device"), "_parts"
        )
        events = events.join(F.broadcast(hot_users), USER, "left").withColumn(
            "_share", salt
        )
        partition_keys = [USER, "_share"]
        is_split = F.isnotnull("_share")
    keys = [*partition_keys, *by]
    projected = events.select(
        *dict.fromkeys([*keys, *slice_cols, *_AGG_INPUT_COLUMNS, "page", "device"])
    )
    repartitioned = repartition_by_row_count(
        projected, skew_stats.events, partition_keys
    )
    distinct_sets = (
        F.expr(f"collect_set({expr}) AS {name}")
        for name, expr in _DISTINCT_VALUE_EXPRS.items()
    )
    # Hash aggregation of sets would hold a task's events and all their summaries in memory at once. Spark does not
    # hash-aggregate collated strings, so this empty key forces a single sort that emits each summary as it completes.
    force_sort_key = F.collate(F.substring(USER, 1, 0), "UTF8_LCASE").alias(
        "_by_sorting"
    )
    # Use a hash as the first grouping key because it sorts much faster than IDs with a common prefix.
    grouped = repartitioned.groupBy(
        F.xxhash64(*partition_keys).alias("_hash"), *keys, *slice_cols, force_sort_key
    )
    partials = grouped.agg(
        *build_event_aggregates(inline_categories), *distinct_sets
    ).drop("_by_sorting")
    if slice_cols:
        preceding = (
            Window.partitionBy("_hash", *keys)
            .orderBy(*slice_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        partials = partials.withColumns(
            {
                name: F.array_except(
                    name, F.flatten(F.collect_list(name).over(preceding))
                )
                for name in _DISTINCT_VALUE_EXPRS
            }
        )
    return partials.withColumn("is_split", is_split).drop("_hash", "_share")


def _can_inline_categories(categories: Categories) -> bool:
    return (
        len(categories.event_types) + len(categories.channels) <= _MAX_INLINE_CATEGORIES
    )


def _with_distinct_counts(partials: DataFrame) -> DataFrame:
    """Add distinct counts from array sizes for unsalted users. Only salted users keep their arrays, for merging."""
    sizes = {
        name: F.expr(f"bigint(if(is_split, 0, size({col})))")
        for name, col in DISTINCT_COUNTS.items()
    }
    return partials.withColumns(sizes).withColumns(
        {col: F.when(F.col("is_split"), F.col(col)) for col in _DISTINCT_VALUE_EXPRS}
    )


def _merge_partial_summaries(
    partials: DataFrame, by: Sequence[str], slice_cols: Sequence[str]
) -> DataFrame:
    """Merge the stored output of ``_with_distinct_counts`` into summaries. Unsalted users need no merging.

    A user's salt buckets may have values in common, so the values are exploded and shuffled by user *and* value.
    Each is then counted once, in the first slice that contains it.
    """
    keys = [USER, *by, *slice_cols]
    is_split = F.col("is_split")
    unsalted, salted = (
        partials.filter(predicate).drop("is_split", *_DISTINCT_VALUE_EXPRS)
        for predicate in (~is_split, is_split)
    )
    array_cols = [F.col(name).cast("array<string>") for name in _DISTINCT_VALUE_EXPRS]
    arrays = partials.filter(is_split).unpivot(keys, array_cols, "_kind", "_values")
    flags = (
        (F.col("_kind") == kind).cast("bigint").alias(name)
        for name, kind in DISTINCT_COUNTS.items()
    )
    first_observations = (
        arrays.select(*keys, "_kind", F.explode("_values").alias("_value"))
        .groupBy(USER, *by, "_kind", "_value")
        .agg(*(F.min(name).alias(name) for name in slice_cols), *flags)
        .drop("_kind", "_value")
    )
    return unsalted.unionByName(
        merge_summaries(union_all([salted, first_observations]), [*by, *slice_cols])
    )


def _with_category_counts(
    summaries: DataFrame, events: DataFrame, categories: Categories, keys: list[str]
) -> DataFrame:
    """Count events by user and category, then pivot the counts into columns once per user.

    This is a no-op for short category lists, which are already counted in the main aggregation.
    """
    if _can_inline_categories(categories):
        return summaries
    field_specs = {
        "event_type": ("count", categories.event_types),
        "channel": ("channel", categories.channels),
    }
    values = events.filter(F.isnotnull(USER) & F.isnotnull("event_id")).unpivot(
        keys, list(field_specs), "field", "value"
    )
    counts = (
        values.filter(F.isnotnull("value")).groupBy(*keys, "field", "value").count()
    )
    maps = (
        F.map_from_entries(
            F.collect_list(F.when(counts.field == field, F.struct("value", "count")))
        ).alias(field)
        for field in field_specs
    )
    columns = (
        f"coalesce({field}[{literal(name)}], 0) AS {_category_column_name(prefix, name)}"
        for field, (prefix, names) in field_specs.items()
        for name in names
    )
    return summaries.join(counts.groupBy(*keys).agg(*maps), keys, "left").selectExpr(
        *summaries.columns, *columns
    )


def merge_summaries(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Combine the summaries of disjoint slices of events."""
    measures = [name for name in summaries.columns if name not in (USER, *by)]
    return summaries.groupBy(USER, *by).agg(
        *(_build_merge_aggregate(name).alias(name) for name in measures)
    )


def compute_cumulative_summaries(slices: DataFrame, slice_by: str) -> DataFrame:
    """Compute each user's cumulative summary up to and including each slice."""
    window = (
        Window.partitionBy(USER)
        .orderBy(slice_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    measures = [name for name in slices.columns if name not in (USER, slice_by)]
    return slices.select(
        USER,
        slice_by,
        *(_build_merge_aggregate(name).over(window).alias(name) for name in measures),
    )


def _build_merge_aggregate(measure: str) -> Column:
    return _MERGE_FUNCTIONS.get(measure, F.sum)(measure)


def compute_behaviour_features(
    summaries: DataFrame,
    as_of: Column,
    categories: Categories = CATEGORIES,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute engagement, event-type, channel and time features. Undefined values default to 0."""
    counts = [_category_column_name("count", name) for name in categories.event_types]
    ratios = [_category_column_name("ratio", name) for name in categories.event_types]
    channels = [_category_column_name("channel", name) for name in categories.channels]
    hour_variance_numerator = "greatest(double(hour_count) * hour_square_sum - double(hour_sum) * hour_sum, 0)"
    features = {
        "total_events": "total_events",
        "unique_pages": "unique_pages",
        "unique_devices": "unique_devices",
        "total_revenue": "nanvl(revenue_sum, 0)",
        "avg_session_duration": "try_divide(duration_sum, duration_count)",
        "max_session_duration": "max_session_duration",
        "avg_pages_per_session": "try_divide(pages_sum, pages_count)",
        "days_active": "days_active",
        **{count: count for count in counts},
        **{
            ratio: f"try_divide({count}, typed_events)"
            for ratio, count in zip(ratios, counts)
        },
        "purchase_rate": "try_divide(purchases, typed_events)",
        **{channel: channel for channel in channels},
        "avg_hour": "try_divide(hour_sum, hour_count)",
        "std_hour": f"sqrt(try_divide({hour_variance_numerator}, double(hour_count) * (hour_count - 1)))",
        "tenure_days": "tenure_days",
        "recency_days": "recency_days",
    }
    first = F.col("first_event")
    last = F.col("last_event")
    spans = summaries.withColumns(
        {
            "tenure_days": full_days_between(first, last),
            "recency_days": full_days_between(last, as_of),
        }
    )
    return spans.selectExpr(
        *keep_cols,
        USER,
        *(f"coalesce({expr}, 0) AS {name}" for name, expr in features.items()),
    )


def join_accounts(users: DataFrame, accounts: DataFrame, how: str) -> DataFrame:
    """Sort-merge join accounts on user ID, so that each task holds only its own partition of the accounts.

    Spark estimates table size from file size, and accounts compress so well that it would broadcast millions of rows.
    """
    return users.join(accounts.hint("merge"), USER, how)


def with_account_features(users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add subscription tier, label and tier code. Users without an account or a label are treated as not churned."""
    joined = join_accounts(
        users, accounts.select(USER, "subscription_tier", LABEL), "left"
    )
    return joined.withColumns(
        {
            LABEL: F.zeroifnull(LABEL),
            "subscription_tier_encoded": encode_subscription(
                F.col("subscription_tier")
            ),
        }
    )


def build_features_from_summaries(
    summaries: DataFrame,
    accounts: DataFrame,
    as_of: datetime,
    categories: Categories = CATEGORIES,
) -> DataFrame:
    return with_account_features(
        compute_behaviour_features(summaries, timestamp_literal(as_of), categories),
        accounts,
    )


def build_user_features(
    events: DataFrame,
    accounts: DataFrame,
    as_of: datetime,
    categories: Categories = CATEGORIES,
    store: Callable[[DataFrame], DataFrame] = stage,
) -> DataFrame:
    """Build the feature table, with one row per user who has events. Recency is measured relative to ``as_of``."""
    return build_features_from_summaries(
        summarize_events(events, categories, store=store), accounts, as_of, categories
    )


def filter_labelled_users(users: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the users whose account has a non-null label."""
    return join_accounts(
        users, accounts.filter(F.isnotnull(LABEL)).select(USER), "left_semi"
    )


def get_model_inputs(features: DataFrame) -> list[str]:
    """Return the numeric column names in schema order, excluding the key, label, cluster, fold and scores."""
    return [
        field.name
        for field in features.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in NON_FEATURE_COLUMNS
    ]


def build_input_array(input_cols: Sequence[str]) -> Column:
    return array_of(f"double({identifier(name)})" for name in input_cols)


def build_feature_matrix(
    features: DataFrame, keep_cols: Sequence[str] = (USER,)
) -> DataFrame:
    """Return each user's ``label`` and ``features`` array, with the ordered feature names in the column metadata."""
    input_cols = get_model_inputs(features)
    values = build_input_array(input_cols).alias(
        "features", metadata={"inputs": input_cols}
    )
    return features.select(*keep_cols, F.col(LABEL).alias("label"), values)


def unpivot_features(features: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot the model inputs into ``feature`` (the unescaped name) and ``value``, retaining ``keep_cols``."""
    input_cols = get_model_inputs(features)
    names = array_of(literal(unescape_name(name)) for name in input_cols)
    values = features.select(
        *keep_cols, F.posexplode(build_input_array(input_cols)).alias("_input", "value")
    )
    return values.select(*keep_cols, names[F.col("_input")].alias("feature"), "value")


def _category_column_name(prefix: str, category: str) -> str:
    return identifier(f"{prefix}_{escape_name(category)}")
