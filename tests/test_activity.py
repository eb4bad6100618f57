"""Sessions, replies, influence and estimates against hand-worked cases and small exact solutions."""

import datetime as dt
import os
import random
import statistics

import numpy as np

from forgepulse.operators import influence, staging
from forgepulse.plans import agents, build, dashboards, publish
from forgepulse.sources import sinks
from forgepulse.sources.versions import VersionedTable

from .builders import UTC, event, events_frame


def moment(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def staged(spark, rows):
    """Rows of (time, login, repository)."""
    return staging.staged_events(events_frame(spark, [
        event(event_id=str(i), created_at=moment(time), actor_login=login, repo_name=repo) for i, (time, login, repo) in enumerate(rows)]))


def utc(value):
    return value.astimezone(UTC).strftime("%d %H:%M:%S") if value.tzinfo else value.strftime("%d %H:%M:%S")


def test_influence_equals_the_dense_solution(spark):
    rng = random.Random(8)
    rows = [("2024-01-06 10:00:00", f"p{int(rng.paretovariate(0.7)) % 60}", f"r/{int(rng.paretovariate(0.5)) % 40}") for _ in range(400)]
    rows += [("2024-01-06 10:00:00", "Copilot", "r/agents"), ("2024-01-06 10:00:00", "r/1", "r/1"), ("2024-01-06 10:00:00", "lone", "r/lone")]
    links = sorted({(login, repo) for _, login, repo in rows if login != "Copilot"})
    nodes = sorted({("p", a) for a, _ in links} | {("r", b) for _, b in links})
    place = {node: i for i, node in enumerate(nodes)}
    joined = np.zeros((len(nodes), len(nodes)))
    for login, repo in links:
        a, b = place["p", login], place["r", repo]
        joined[a, b] = joined[b, a] = 1
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * joined / joined.sum(axis=0), np.full(len(nodes), 0.15 / len(nodes)))
    found = {r["repo_name"]: r for r in influence.repo_influence(staged(spark, rows)).collect()}
    assert found.keys() == {repo for _, repo in links}
    for name, row in found.items():
        assert abs(row["influence"] / exact[place["r", name]] - 1) < 1e-3
        assert row["contributors"] == joined[place["r", name]].sum()
    assert influence.repo_influence(staged(spark, [("2024-01-06 10:00:00", "Copilot", "a/a")])).count() == 0


def test_adopting_agents_rewrites_only_their_dates(spark, scratch):
    rows = [event(event_id=str(i), actor_login=login, created_at=moment(f"2024-01-0{day} 10:00:00"))
            for i, (login, day) in enumerate([("helper", 1), ("helper", 1), ("Copilot", 1), ("ann", 1), ("Copilot", 2), ("Helper", 2)])]
    table, folder = os.path.join(scratch, "events"), os.path.join(scratch, "marts")
    sinks.write_clustered(events_frame(spark, rows), table)
    build.model_build(sinks.read_event_table(spark, table), folder, run_checks=False)
    labels = spark.createDataFrame([("helper", "ai_agent"), ("Copilot", "ai_agent"), ("ann", "human")], "actor_login string, label string")
    mart = VersionedTable(spark, f"{folder}/ai_agent_stats", "stats_date")
    untouched = mart.parts()["2024-01-02"]
    for _ in range(2):
        report = sorted(map(tuple, agents.adopt_new_agents(spark, table, folder, labels).collect()))
        assert report == [(dt.date(2024, 1, 1), 4, 1, 1, 3, 25.0, 75.0), (dt.date(2024, 1, 2), 2, 0, 1, 1, 50.0, 50.0)]
        assert mart.latest() == 2 and mart.parts()["2024-01-02"] == untouched
    assert {(r["actor_type"], r["total_events"]) for r in mart.read().where("stats_date = '2024-01-01'").collect()} == {
        ("Other AI", 2), ("Copilot", 1)}


def test_published_tiles_equal_their_queries(spark, small, scratch):
    report = dict(map(tuple, dashboards.publish_dashboards(spark, small, folder=scratch).collect()))
    assert len(report) == 17
    for name, rows in report.items():
        query = getattr(dashboards, name)(spark, small)
        tile = publish.published_tile(spark, scratch, name, query.schema)
        expected = sorted(map(repr, map(tuple, query.collect())))
        assert sorted(map(repr, map(tuple, tile.collect()))) == expected and rows == len(expected)
