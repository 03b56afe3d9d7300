"""SQL fragments shared across queries."""

from __future__ import annotations

from collections.abc import Iterable

from scoreloom.presets import NON_TEXT_INPUTS


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def finite(expr: str) -> str:
    """Build SQL that casts ``expr`` to a double, mapping NaN and infinity to null."""
    return f"(CASE WHEN isfinite(({expr})::DOUBLE) THEN ({expr})::DOUBLE END)"


def smoothed_ratio(total: str, count: str) -> str:
    """Build SQL for ``total / (count + 1)``, yielding null where the ratio is undefined."""
    return f"({finite(total)} / nullif({count}::DOUBLE + 1, 0))"


def band(score: str, default: str = "NULL") -> str:
    """Build SQL that bins ``score`` into right-closed risk bands, falling back to ``default``."""
    return f"""CASE WHEN {score} > 0 AND {score} <= 0.3e0 THEN 'Low Risk'
        WHEN {score} > 0.3e0 AND {score} <= 0.7e0 THEN 'Medium Risk'
        WHEN {score} > 0.7e0 AND {score} <= 1 THEN 'High Risk' ELSE {default} END"""


SPEND_PER_TRANSACTION = smoothed_ratio(
    "total_spend_last_30d", "num_transactions_last_30d"
)


def unpivot_numeric_inputs(relation: str, key_columns: str) -> str:
    """Build SQL that unpivots numeric model inputs into rows of ``feature_no``, ``feature`` and nullable ``value``."""
    return f"""
    SELECT {key_columns}, unnest(range({len(NON_TEXT_INPUTS) + 2})) AS feature_no,
        unnest([{format_each("'{0}'", NON_TEXT_INPUTS)}, 'hour', 'spend_per_transaction']) AS feature,
        unnest([{format_each(finite("{0}"), NON_TEXT_INPUTS)}, hour(ts), {SPEND_PER_TRANSACTION}]) AS value
    FROM {relation}"""


# Expressions over records joined to their model's terms: the term's raw input, its standardised input, and the
# weighted sum over all terms that gives the record's score.
TERM_INPUT = f"""coalesce(CASE feature
    WHEN 'intercept' THEN 1 WHEN 'hour' THEN hour(ts) WHEN 'spend_per_transaction' THEN {SPEND_PER_TRANSACTION}
    WHEN 'region_' || region THEN 1 WHEN 'customer_segment_' || customer_segment THEN 1
    {format_each("WHEN '{0}' THEN " + finite("{0}"), NON_TEXT_INPUTS, " ")} END, 0)"""
SCALED_INPUT = (
    f"({TERM_INPUT} - train_mean) / CASE train_std WHEN 0 THEN 1 ELSE train_std END"
)
STORED_SCORE = f"sum(weight * {SCALED_INPUT})"

CHURN_VERSIONS = "(SELECT * FROM model_versions WHERE model_name = 'churn_predictor')"
USABLE_VERSIONS = (
    f"(SELECT * FROM {CHURN_VERSIONS} WHERE run_id IN (SELECT run_id FROM model_terms))"
)

STAGING_TERMS = f"""(
    SELECT model_version, coalesce(tags['deployment_status'], 'unknown') AS model_stage, model_terms.*
    FROM (SELECT * FROM {CHURN_VERSIONS}
          ORDER BY coalesce(tags['deployment_status'] = 'staging', false) DESC, model_version DESC LIMIT 1)
    JOIN model_terms USING (run_id))"""

PREDICTIONS = (
    f"(SELECT DISTINCT *, {finite('churn_probability')} AS score FROM prediction_log)"
)
ACTIVITY = "(SELECT DISTINCT * FROM user_activity WHERE user_id IS NOT NULL AND ts IS NOT NULL)"
PURCHASES = f"(SELECT * REPLACE ({finite('amount')} AS amount) FROM {ACTIVITY} WHERE activity_type = 'purchase')"
