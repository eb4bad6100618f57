"""Dashboard tiles on hand-made mart rows: ties, the first date of the window, the date before it, and empty windows.

The window of 30 days up to 31 January begins on 1 January.
"""

import datetime as dt

import pytest

from forgepulse.operators import dashboards as dash
from forgepulse.operators import quality, staging
from forgepulse.sources import sinks
from forgepulse.sources.tables import lookup_events

from .builders import UTC, event, events_frame

AS_OF, LATER = dt.date(2024, 1, 31), dt.date(2025, 1, 1)
EDGE, BEFORE = dt.date(2024, 1, 1), dt.date(2023, 12, 31)


def rows(frame):
    return [tuple(r) for r in frame.collect()]


@pytest.fixture(scope="module")
def agents(spark):
    return spark.createDataFrame([
        (BEFORE, "Claude", 8, 1, 1, 8, 0, 0, 0), (EDGE, "Claude", 4, 2, 3, 1, 1, 2, 0), (dt.date(2024, 1, 8), "Claude", 6, 1, 2, 0, 0, 0, 0),
        (EDGE, "Copilot", 10, 1, 5, 5, 0, 0, 5)],
        "stats_date date, actor_type string, total_events long, unique_agents long, repos_touched long, push_events long, pr_events long, comment_events long, star_events long")


@pytest.fixture(scope="module")
def daily(spark):
    return spark.createDataFrame([
        (BEFORE, "PushEvent", 100, 100, 100, 0), (EDGE, "PushEvent", 30, 40, 30, 0), (EDGE, "ForkEvent", 10, 40, 10, 0),
        (dt.date(2024, 1, 6), "PushEvent", 20, 20, 0, 20)],
        "stats_date date, event_type string, total_events long, total_daily_events long, weekday_events long, weekend_events long")


def staged(spark, found):
    return staging.staged_events(events_frame(spark, [
        event(event_id=str(i), created_at=dt.datetime(day.year, day.month, day.day, hour, tzinfo=UTC), actor_login=login, repo_name=repo)
        for i, (day, hour, login, repo) in enumerate(found)]))


def test_score_cards(agents, daily):
    assert rows(dash.ai_scorecards(agents, daily, AS_OF)) == [(20, 2, 10, 60, 20 / 60)]
    assert rows(dash.ai_scorecards(agents, daily, LATER)) == [(0, 0, 0, None, None)]


def test_agent_timeline_sees_rows_before_the_window(agents):
    found = sorted(rows(dash.agent_timeline(agents, AS_OF)), key=str)
    # 8 January averages itself with no other row: 1 January is eight dates back.
    assert found == [(EDGE, "Claude", 4, 6.0), (EDGE, "Copilot", 10, 10.0), (dt.date(2024, 1, 8), "Claude", 6, 6.0)]
    assert rows(dash.agent_timeline(agents, LATER)) == []


def test_agent_event_mix(agents):
    found = sorted(rows(dash.agent_event_mix(agents, AS_OF)))
    assert found == [("Claude", 1, 1, 2, 0, 0.25, 0.25, 0.5, 0.0), ("Copilot", 5, 0, 0, 5, 0.5, 0.0, 0.0, 0.5)]
    assert rows(dash.agent_event_mix(agents.where("push_events + pr_events + star_events = 0"), AS_OF)) == [
        ("Claude", 0, 0, 0, 0, None, None, None, None)]


def test_blended_ratio_has_dates_without_agents(agents, daily):
    assert sorted(rows(dash.blend_ai_ratio(agents, daily))) == [
        (BEFORE, 8, 100, 0.08), (EDGE, 14, 40, 0.35), (dt.date(2024, 1, 6), 0, 20, 0.0)]


def test_trend_averages_days_not_rows(daily):
    found = sorted(rows(dash.daily_activity_trend(daily, AS_OF, 30)), key=str)
    assert found == [(EDGE, "ForkEvent", 10, 40, 30.0), (EDGE, "PushEvent", 30, 40, 30.0), (dt.date(2024, 1, 6), "PushEvent", 20, 20, 30.0)]
    assert rows(dash.daily_activity_trend(daily, LATER, 30)) == []


def test_weekday_against_weekend(daily):
    assert rows(dash.weekday_vs_weekend(daily, AS_OF)) == [(40, 20, 100.0)]
    assert rows(dash.weekday_vs_weekend(daily.where("weekend_events = 0"), AS_OF)) == [(40, 0, None)]
    assert rows(dash.weekday_vs_weekend(daily, LATER)) == [(None, None, None)]


def test_adoption_and_gauge(spark):
    timeline = spark.createDataFrame([
        (dt.date(2024, 1, 25), 8, 2, 6, 25.0, 1, 1, 3), (dt.date(2024, 1, 24), 3, 1, 2, 33.33, 0, 1, 0), (dt.date(2024, 1, 23), 9, 9, 0, 100.0, 9, 0, 0)],
        "event_date date, total_events long, ai_events long, human_events long, ai_percentage double, copilot_events long, claude_events long, cicd_events long")
    assert rows(dash.ai_adoption(timeline))[0] == (dt.date(2024, 1, 23), 100.0, 9, 0, 9, 0, 0, 20.0)
    assert rows(dash.ai_vs_human(timeline, AS_OF)) == [(3, 8, 27.27)]
    assert rows(dash.ai_vs_human(timeline, LATER)) == [(None, None, None)]


def test_busiest_repositories_and_ties(spark):
    health = spark.createDataFrame([
        (EDGE, "b/x", "Healthy", 5, 90.0), (AS_OF, "b/x", "Critical", 1, None), (EDGE, "a/x", "Critical", 6, 10.0), (EDGE, "c/x", "Critical", 6, None),
        (BEFORE, "d/x", "Healthy", 99, 99.0)],
        "snapshot_date date, repo_full_name string, health_status string, total_events long, overall_health_score double")
    assert sorted(rows(dash.top_repos_by_health(health, AS_OF, k=2))) == [("a/x", "Critical", 6), ("b/x", "Critical", 1), ("b/x", "Healthy", 5)]
    assert sorted(rows(dash.health_trend(health, AS_OF, 30)), key=str) == [
        (EDGE, "Critical", 2, 10.0), (EDGE, "Healthy", 1, 90.0), (AS_OF, "Critical", 1, None)]
    assert rows(dash.top_repos_by_health(health, LATER)) == rows(dash.health_trend(health, LATER)) == []


def test_top_ai_repositories_and_heatmaps(spark):
    stg = staged(spark, [(EDGE, 0, "Copilot", "b/x"), (EDGE, 23, "copilot[bot]", "b/x"), (EDGE, 5, "Claude", "a/x"), (AS_OF, 5, "Claude", "a/x"),
                         (AS_OF, 5, "Claude", "c/x"), (AS_OF, 5, "ann", "d/x"), (BEFORE, 5, "Claude", "d/x")])
    assert rows(dash.top_ai_repos(stg, AS_OF, k=2)) == [("a/x", 2, 1), ("b/x", 2, 2)]
    cells = {r[0]: {h: n for h, n in enumerate(r[1:]) if n} for r in rows(dash.agent_hour_heatmap(stg, AS_OF))}
    assert cells == {"Claude": {5: 3}, "Copilot": {0: 1, 23: 1}}
    # 1 January 2024 is a Monday (2), 31 January a Wednesday (4).
    cells = {r[0]: {h: n for h, n in enumerate(r[1:]) if n} for r in rows(dash.weekday_hour_heatmap(stg, AS_OF))}
    assert cells == {2: {0: 1, 5: 1, 23: 1}, 4: {5: 3}}
    assert rows(dash.agent_hour_heatmap(stg, LATER)) == rows(dash.top_ai_repos(stg, LATER)) == []


def test_controls_and_lookup(spark, scratch):
    found = [(EDGE, 1, "ann", "a/x"), (EDGE, 2, "Copilot", "a/x"), (AS_OF, 3, "ann", "b/x"), (BEFORE, 4, "ann", "a/x")]
    stg = staged(spark, found)
    ids = lambda frame: sorted(r["event_id"] for r in frame.collect())
    chosen = lambda **options: ids(dash.apply_controls(stg, EDGE, AS_OF, **{"actor_types": [], "repos": [], "event_types": [], "owners": [], **options}))
    assert chosen() == ["0", "1", "2"]
    assert chosen(actor_types=["Human"], owners=["a"]) == ["0"]
    assert chosen(repos=["b/x", "a/x"], event_types=["PushEvent"]) == ["0", "1", "2"] and chosen(event_types=["ForkEvent"]) == []
    table = f"{scratch}/events"
    sinks.write_clustered(stg.select(*sinks.EVENT_COLUMNS), table)
    assert ids(lookup_events(spark, table, EDGE, EDGE, ["event_id"], actor_login="ann")) == ["0"]
    assert ids(lookup_events(spark, table, BEFORE, AS_OF, repo_name="a/x", actor_login=None)) == ["0", "1", "3"]
    with pytest.raises(ValueError):
        lookup_events(spark, table, EDGE, AS_OF, payload="{}")
    assert rows(quality.events_per_day(stg, EDGE)) == [(EDGE, 2), (AS_OF, 1)]
