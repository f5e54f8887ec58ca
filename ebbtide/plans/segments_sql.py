"""DuckDB reference SQL for the segment queries, run against views named after the tables."""

from ebbtide.defaults import SEGMENT_INPUTS
from ebbtide.plans.features_sql import USER_FEATURES
from ebbtide.plans.scoring_sql import SCORED_FEATURES


def _format_per_input(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(x=name) for name in SEGMENT_INPUTS)


_MEAN = "(SELECT avg({x}) FROM inputs)"
_STDDEV = "(SELECT stddev_pop({x}) FROM inputs)"
_STANDARDIZED = _format_per_input(
    f"coalesce(({{x}} - {_MEAN}) / nullif({_STDDEV}, 0), 0) AS z_{{x}}"
)

_POINTS_AND_CENTRES = f"""
inputs AS MATERIALIZED (SELECT user_id, {_format_per_input("{x}")} FROM ({USER_FEATURES})),
points AS MATERIALIZED (SELECT user_id, {_STANDARDIZED} FROM inputs),
centres_0 AS MATERIALIZED (SELECT segment_id, {_STANDARDIZED} FROM segment_centres)
"""


def _nearest_centre_sql(centres: str) -> str:
    """Return SQL for each point with its nearest ``segment_id`` in ``centres`` and the squared distance to it."""
    squared_distance = _format_per_input("(p.z_{x} - c.z_{x}) ** 2", " + ")
    return f"""
    SELECT * EXCLUDE (listed),
           unnest(list_min([{{'squared': {squared_distance}, 'segment_id': c.segment_id}} FOR c IN listed]))
    FROM (SELECT *, (SELECT list({centres}) FROM {centres}) AS listed FROM points) p
    """


def _update_centres_sql(step: int) -> str:
    return f"""
    centres_{step + 1} AS MATERIALIZED (
        SELECT segment_id, {_format_per_input("coalesce(avg(n.z_{x}), any_value(c.z_{x})) AS z_{x}")}
        FROM centres_{step} c LEFT JOIN ({_nearest_centre_sql(f"centres_{step}")}) n USING (segment_id)
        GROUP BY segment_id
    )"""


STANDARDIZED_INPUTS = f"WITH {_POINTS_AND_CENTRES} FROM points"

NEAREST_SEGMENTS = f"""
WITH {_POINTS_AND_CENTRES}
SELECT user_id, segment_id, sqrt(squared) AS distance FROM ({_nearest_centre_sql("centres_0")})
"""

REFINED_CENTRES = f"""
WITH {_POINTS_AND_CENTRES}, {", ".join(map(_update_centres_sql, range(20)))}
SELECT segment_id, count(user_id) AS size, coalesce(sum(squared), 0) AS within_ss,
       {_format_per_input(f"any_value(c.z_{{x}}) * {_STDDEV} + {_MEAN} AS {{x}}")}
FROM centres_20 c LEFT JOIN ({_nearest_centre_sql("centres_20")}) USING (segment_id) GROUP BY segment_id
"""

SEGMENT_RISK_MIX = f"""
SELECT segment_id, risk_tier, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY segment_id) AS segment_share, avg(churned) AS churn_rate,
       avg(churn_probability) AS mean_probability, sum(total_revenue) AS total_revenue
FROM ({NEAREST_SEGMENTS}) JOIN ({SCORED_FEATURES}) USING (user_id) GROUP BY segment_id, risk_tier
"""
