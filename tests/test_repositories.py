"""Pull requests and AI adoption on a few made-up events."""

import datetime as dt

from forgepulse.operators import dashboards, marts, repositories, staging

from .builders import UTC, event, events_frame

AGENT = "claude[bot]"


def at(day, hour=9):
    return dt.datetime(2024, 2, day, hour, tzinfo=UTC)


def test_pull_request_history(spark):
    pull, review = "PullRequestEvent", "PullRequestReviewEvent"
    rows = [
        event("1", pull, "bob", created_at=at(1), payload='{"action":"opened","number":7}'),
        event("2", review, AGENT, created_at=at(2), payload='{"action":"created","pull_request":{"number":7}}'),
        event("2", review, AGENT, created_at=at(2), payload='{"action":"created","pull_request":{"number":7}}'),
        event("3", pull, "bob", created_at=at(3), payload='{"action":"closed","number":7,"pull_request":{"merged":true}}'),
        event("4", review, "eve", created_at=at(4), payload='{"pull_request":{"number":8}}'),
        event("5", pull, "eve", created_at=at(4), payload='{"action":"opened","number":"9"}'),
        event("6", pull, "eve", created_at=at(4), payload="no json")]
    history = repositories.pull_request_history(staging.staged_events(events_frame(spark, rows)))
    seven, eight = history.orderBy("pr_number").collect()
    assert (seven.pr_number, seven.opened_by, seven.author_type, seven.ai_reviews, seven.other_reviews) == (7, "bob", "Human", 1, 0)
    assert seven.merged_at == seven.closed_at and seven.merged_at > seven.first_review_at > seven.opened_at
    assert (eight.pr_number, eight.opened_at, eight.other_reviews) == (8, None, 1)


def test_ai_adoption_effect(spark):
    rows = [event("1", actor_login="ann", created_at=at(1)), event("2", actor_login="ann", created_at=at(2)),
            event("3", actor_login=AGENT, created_at=at(10)), event("4", actor_login="ann", created_at=at(10)),
            event("5", actor_login="bob", created_at=at(11)), event("6", actor_login="bob", repo_name="a/none")]
    effect = repositories.ai_adoption_effect(staging.staged_events(events_frame(spark, rows)),
                                             dt.date(2024, 1, 1), dt.date(2024, 3, 11))
    assert [tuple(r) for r in effect.collect()] == [("acme/widgets", dt.date(2024, 2, 10), 2, 1, 1, 1, True)]


def test_health_controls(spark):
    rows = [event("1", created_at=at(1)), event("2", repo_name="other/x", created_at=at(2))]
    health = marts.repo_health(staging.staged_events(events_frame(spark, rows)))
    kept = lambda *a: [r.repo_owner for r in dashboards.apply_health_controls(health, at(1).date(), at(2).date(), *a).collect()]
    assert sorted(kept()) == ["acme", "other"]
    assert kept(["acme"], ["Critical"]) == ["acme"] and kept([], ["Healthy"]) == []
