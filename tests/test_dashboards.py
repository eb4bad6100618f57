"""Marts and dashboards on a few events, with results worked out by hand."""

import datetime as dt

import pytest

from forgepulse.operators import dashboards as dash
from forgepulse.operators import marts, staging

from .builders import UTC, event, events_frame

AS_OF = dt.date(2024, 1, 8)
FRIDAY, SATURDAY = dt.date(2024, 1, 5), dt.date(2024, 1, 6)
AGENT = "claude[bot]"


def at(day, hour):
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=UTC)


@pytest.fixture(scope="module")
def staged(spark):
    """Friday: three pushes and a pull request; Saturday: a push and a comment by an AI agent."""
    rows = [
        event("1", "PushEvent", "alice", "acme/widgets", at(FRIDAY, 9)),
        event("2", "PushEvent", "alice", "acme/gears", at(FRIDAY, 17)),
        event("3", "PushEvent", "bob", "acme/widgets", at(FRIDAY, 18), public=False),
        event("4", "PullRequestEvent", AGENT, "acme/widgets", at(FRIDAY, 3)),
        event("5", "PushEvent", "bob", "other/tools", at(SATURDAY, 9)),
        event("6", "IssueCommentEvent", AGENT, "other/tools", at(SATURDAY, 9)),
        event("", "PushEvent", "nobody", "acme/widgets", at(SATURDAY, 9)),
    ]
    return staging.staged_events(events_frame(spark, rows)).cache()


def rows(df, *columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


def test_daily_stats(staged):
    stats = {(r["stats_date"], r["event_type"]): r for r in marts.daily_stats(staged).collect()}
    assert len(stats) == 4
    push = stats[FRIDAY, "PushEvent"]
    assert (push["total_events"], push["unique_actors"], push["unique_repos"], push["unique_owners"]) == (3, 2, 2, 1)
    assert (push["business_hours_events"], push["off_hours_events"], push["weekend_events"]) == (2, 1, 0)
    assert (push["public_events"], push["private_events"]) == (2, 1)
    assert (push["total_daily_events"], push["total_unique_actors"], push["event_type_diversity"]) == (4, 3, 2)
    assert push["event_type_share"] == 0.75 and push["actor_concentration"] == pytest.approx(2 / 3)
    assert stats[SATURDAY, "PushEvent"]["weekend_ratio"] == 1.0


def test_agent_marts(staged):
    agents = {r["stats_date"]: r for r in marts.ai_agent_stats(staged).collect()}
    assert (agents[FRIDAY]["total_events"], agents[FRIDAY]["pr_events"], agents[FRIDAY]["pr_ratio"]) == (1, 1, 1.0)
    assert agents[SATURDAY]["comment_events"] == 1 and agents[SATURDAY]["avg_activity_hour"] == 9.0
    assert rows(marts.ai_ratio_timeline(staged), "event_date", "total_events", "ai_events", "ai_percentage") == [
        (FRIDAY, 4, 1, 25.0), (SATURDAY, 2, 1, 50.0)]


def test_event_dashboards(staged):
    assert [tuple(r)[:2] for r in dash.top_contributors(staged, AS_OF, k=2).collect()] == [("alice", 2), ("bob", 2)]
    shares = {r["actor_type"]: r["percentage"] for r in dash.actor_type_share(staged, AS_OF).collect()}
    assert shares["Human"] == pytest.approx(66.67, abs=0.01)
    assert dash.top_ai_repos(staged, AS_OF).count() == 2
    assert dash.top_contributors(staged, dt.date(2025, 1, 1)).count() == 0


def test_mart_dashboards(staged):
    daily, agents = marts.daily_stats(staged), marts.ai_agent_stats(staged)
    assert rows(dash.event_type_distribution(daily, AS_OF), "event_type", "total_events") == [
        ("PushEvent", 4), ("IssueCommentEvent", 1), ("PullRequestEvent", 1)]
    totals = dash.weekday_vs_weekend(daily, AS_OF).first().asDict()
    assert {4, 2} <= set(totals.values())
    assert dash.agent_distribution(agents, AS_OF).first()["total_events"] == 2
    assert dash.ai_scorecards(agents, daily, AS_OF).count() == 1
    assert dash.event_type_distribution(daily, dt.date(2025, 1, 1)).count() == 0


def test_ratio_blend_share_and_preview(staged):
    daily, agents = marts.daily_stats(staged), marts.ai_agent_stats(staged)
    assert sorted(rows(dash.blend_ai_ratio(agents, daily), "stats_date", "ai_events", "ai_ratio")) == [
        (FRIDAY, 1, 0.25), (SATURDAY, 1, 0.5)]
    kinds = dash.event_type_distribution(daily, AS_OF)
    assert dict(rows(dash.share_of_total(kinds, "total_events"), "event_type", "share"))["PushEvent"] == pytest.approx(4 / 6)
    assert rows(dash.preview(staged, 2, ["created_at", "event_id"]), "event_id") == [("4",), ("1",)]
