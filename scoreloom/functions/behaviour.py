"""Spending, engagement and support features for customer records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.numeric import clip, flag, smoothed_ratio

# Engagement score weights, and the number of email opens at which the email component is capped.
APP_POINTS = 2
EMAIL_POINTS = 3
EMAIL_OPENS_CAP = 10

# Flag customers with more tickets or fewer email opens than these thresholds.
HIGH_TICKETS_THRESHOLD = 2
LOW_EMAIL_OPENS_THRESHOLD = 2


def spend_per_transaction(
    spend: Column | str = "total_spend_last_30d",
    transactions: Column | str = "num_transactions_last_30d",
) -> Column:
    """Compute ``spend / (transactions + 1)``, using the last 30 days by default."""
    return smoothed_ratio(spend, transactions)


def engagement_score(has_app: Column, email_opens: Column) -> Column:
    """Score engagement from 0 to 5 based on app usage and email opens; null if either input is null."""
    return (
        has_app.cast("double") * APP_POINTS
        + clip(email_opens / EMAIL_OPENS_CAP, 0.0, 1.0) * EMAIL_POINTS
    )


def behaviour_columns(get_field: Callable[[str], Column] = F.col) -> dict[str, Column]:
    """Return all behaviour features keyed by name. ``get_field`` resolves a field name to a column."""
    spend = get_field("total_spend_last_30d")
    email_opens = get_field("email_opens_last_30d")
    return {
        "spend_per_transaction": spend_per_transaction(
            spend, get_field("num_transactions_last_30d")
        ),
        "avg_product_value": smoothed_ratio(spend, get_field("num_products")),
        "engagement_score": engagement_score(get_field("has_mobile_app"), email_opens),
        "high_support_tickets": flag(
            get_field("support_tickets_last_90d") > HIGH_TICKETS_THRESHOLD
        ),
        "low_engagement": flag(email_opens < LOW_EMAIL_OPENS_THRESHOLD),
    }
