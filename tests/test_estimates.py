"""Approximate statistics against exact counts, and the learned classifier's quality."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from forgepulse.operators import actor_model, estimates
from forgepulse.plans import models
from forgepulse.plans import estimates as estimate_jobs
from forgepulse.sources.tables import read_table

AS_OF = dt.date(2024, 3, 31)


def test_distinct_estimates_within_five_percent(spark, medium):
    stg = models.staged(spark, medium)
    exact = {r["event_date"]: r for r in stg.groupBy("event_date").agg(
        F.count_distinct("actor_login").alias("a"), F.count_distinct("repo_name").alias("r")).collect()}
    doubled = stg.unionByName(stg)
    for r in estimates.approx_daily_unique_actors(doubled).collect():
        e = exact[r["event_date"]]
        assert abs(r["approx_unique_actors"] - e["a"]) <= 0.05 * e["a"]
        assert abs(r["approx_unique_repos"] - e["r"]) <= 0.05 * e["r"]


def test_top_repos_within_tolerance(spark, medium):
    stg = models.staged(spark, medium)
    window = stg.where(F.col("event_date") >= F.date_sub(F.lit(AS_OF), 30))
    n = window.count()
    exact = {r["repo_name"]: r["c"] for r in window.groupBy("repo_name").agg(F.count(F.lit(1)).alias("c")).collect()}
    ranked = sorted(exact.values(), reverse=True)
    twentieth = ranked[19]
    got = {r["repo_name"]: r["approx_events"] for r in estimates.approx_top_repos(stg, AS_OF).collect()}
    assert len(got) <= 20
    for repo, est in got.items():
        assert abs(est - exact[repo]) <= 0.001 * n + 1e-9
        assert exact[repo] >= twentieth - 0.002 * n
    for repo, c in exact.items():
        if c > twentieth + 0.002 * n:
            assert repo in got


def test_features_ignore_repeated_rows(spark, small):
    events = models.events(spark, small)
    once = actor_model.login_features(events)
    twice = actor_model.login_features(events.unionByName(events))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_learned_classifier_quality(spark, scale):
    from .conftest import tables
    metrics = {r["metric"]: r["value"] for r in
               estimate_jobs.learned_bot_detector_quality(spark, tables(scale)).collect()}
    assert metrics["accuracy"] >= 0.95
    for label in actor_model.LABELS:
        assert metrics[f"recall_{label}"] >= 0.7


def test_every_login_gets_one_label(spark, small):
    out = estimate_jobs.learned_bot_detector(spark, small)
    logins = models.events(spark, small).where(F.col("actor_login") != "").select("actor_login").distinct()
    assert out.count() == logins.count()
    bad = out.where(~F.col("predicted_label").isin(actor_model.LABELS) | ~F.col("score").between(0, 1))
    assert bad.count() == 0
    labels = read_table(spark, small, "login_labels")
    assert labels.count() > 0


def test_predictions_ignore_row_order_and_repeats(spark, small):
    events = models.events(spark, small)
    labels = read_table(spark, small, "login_labels")
    shuffled = events.unionByName(events).orderBy(F.rand(7)).repartition(5)

    def predictions(evs):
        features = actor_model.login_features(evs)
        model = actor_model.fit(features, labels)
        return sorted((r["actor_login"], r["predicted_label"], round(r["score"], 9))
                      for r in actor_model.predict(model, features).collect())

    assert predictions(events) == predictions(shuffled)


def test_rule_disagreements(spark, medium):
    out = estimate_jobs.actor_rule_disagreements(spark, medium).collect()
    assert all(r["rule_label"] != r["predicted_label"] for r in out)
    counts = [r["events"] for r in out]
    assert counts == sorted(counts, reverse=True)
    rows = {r["actor_login"]: r for r in out}
    # Listed AI logins are settled by the rules, so they never disagree.
    assert not any(r["rule_label"] == "ai_agent" for r in out)
    assert all(r["events"] > 0 for r in rows.values())
