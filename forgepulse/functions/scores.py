"""Repository health scores for one repository on one day.

The overall score weighs activity 0.4, diversity 0.3 and consistency 0.3 and is
rounded to two decimals, halves away from zero. Any NULL part makes it NULL,
and a NULL score is ``Critical``. Arithmetic is on doubles, in the order
written, so boundary cases such as 20.0 and 50.0 land where they should.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds (exclusive) of total events and the activity score below each.
ACTIVITY_STEPS = [(10, 20), (50, 40), (100, 60), (500, 80)]
ACTIVITY_TOP = 100

WEIGHT_ACTIVITY = 0.4
WEIGHT_DIVERSITY = 0.3
WEIGHT_CONSISTENCY = 0.3

# Lowest rounded overall score of each status, best first; below the last,
# or NULL, is Critical.
STATUS_FLOORS = [(80.0, "Healthy"), (50.0, "Moderate"), (20.0, "At Risk")]
CRITICAL = "Critical"
HEALTH_STATUSES = [label for _, label in STATUS_FLOORS] + [CRITICAL]


def activity_score(total_events: Column) -> Column:
    """0 for no events, then 20/40/60/80 below 10/50/100/500, else 100."""
    expr = F.when(total_events == 0, F.lit(0))
    for bound, score in ACTIVITY_STEPS:
        expr = expr.when(total_events < bound, F.lit(score))
    return expr.otherwise(F.lit(ACTIVITY_TOP)).cast("long")


def diversity_score(push: Column, pr: Column, comment: Column, watch: Column, fork: Column) -> Column:
    """0 without pushes, PRs or comments; else positive kinds of five / 5 * 100."""
    kinds = sum((c > 0).cast("int") for c in (push, pr, comment, watch, fork))
    return (F.when((push + pr + comment) == 0, F.lit(0.0))
            .otherwise(kinds.cast("double") / F.lit(5.0) * F.lit(100.0)))


def consistency_score(volatility: Column, mean: Column) -> Column:
    """0 for a zero mean; NULL when volatility is NULL; else max(0, 100 - cv * 100)."""
    raw = F.lit(100.0) - F.try_divide(volatility, mean) * F.lit(100.0)
    return (F.when(mean == 0, F.lit(0.0))
            .when(raw.isNull(), F.lit(None).cast("double"))
            .otherwise(F.greatest(F.lit(0.0), raw)))


def overall_health_score(activity: Column, diversity: Column, consistency: Column) -> Column:
    """Weighted sum rounded to two decimals; NULL if any part is NULL."""
    weighted = (activity.cast("double") * F.lit(WEIGHT_ACTIVITY)
                + diversity * F.lit(WEIGHT_DIVERSITY)
                + consistency * F.lit(WEIGHT_CONSISTENCY))
    return F.round(weighted, 2)


def health_status(score: Column) -> Column:
    """Status of the rounded overall score; NULL is Critical."""
    expr = None
    for floor, label in STATUS_FLOORS:
        expr = F.when(score >= floor, label) if expr is None else expr.when(score >= floor, label)
    return expr.otherwise(CRITICAL)
