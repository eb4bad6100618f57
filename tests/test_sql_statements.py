"""Every query that has a SQL statement gives the same rows as that statement."""

import os

import pytest

from forgepulse.plans import checks, dashboards, models

from .compare import normalise, spark_rows
from .conftest import data_root, tables as scale_dir


def folders():
    out = [scale_dir("sf0.001")]
    odd = os.path.join(data_root(), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("query", ["ai_ratio_timeline", "events_per_day"])
def test_date_order(spark, medium, query):
    fn = getattr(models, query, None) or getattr(checks, query)
    dates = [r[0] for r in fn(spark, medium).collect()]
    assert dates == sorted(dates)


def test_busiest_first(spark, medium):
    rows = dashboards.actor_type_share(spark, medium).collect()
    counts = [r["events"] for r in rows]
    assert counts == sorted(counts, reverse=True)
    assert abs(sum(r["percentage"] for r in rows) - 100.0) < 0.1


def test_dashboards_from_published_marts(spark, medium, scratch):
    import os
    from forgepulse.plans import build
    folder = os.path.join(scratch, "marts")
    build.model_build(models.events(spark, medium), folder, run_checks=False)
    for name in ["top_repos_by_health", "daily_activity_trend", "weekday_vs_weekend",
                 "health_trend", "event_type_distribution", "filter_options", "ai_scorecards",
                 "agent_distribution", "agent_timeline", "agent_event_mix"]:
        fn = getattr(dashboards, name)
        # Means of doubles may differ in the last bits with the summation order.
        built = normalise(spark_rows(fn(spark, medium)))
        published = normalise(spark_rows(fn(spark, medium, marts_folder=folder)))
        assert built == published, name
