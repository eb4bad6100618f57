import datetime as dt

from forgepulse.operators import marts, staging

from .builders import UTC, event, events_frame


def test_repository_parts(spark):
    names = ["acme/widgets", "a/b/c", "acme/", "noslash", ""]
    rows = [event(event_id=str(i), repo_name=n) for i, n in enumerate(names)]
    got = {r["repo_name"]: r for r in staging.staged_events(events_frame(spark, rows)).collect()}
    assert (got["acme/widgets"]["repo_owner_parsed"], got["acme/widgets"]["repo_name_parsed"]) == ("acme", "widgets")
    assert (got["a/b/c"]["repo_owner_parsed"], got["a/b/c"]["repo_name_parsed"]) == ("a", "b")
    assert (got["acme/"]["repo_owner_parsed"], got["acme/"]["repo_name_parsed"]) == ("acme", "")
    assert (got["noslash"]["repo_owner_parsed"], got["noslash"]["repo_name_parsed"]) == ("noslash", None)
    assert (got[""]["repo_owner_parsed"], got[""]["repo_name_parsed"]) == ("", None)
    assert got["a/b/c"]["repo_owner"] == "a" and got["noslash"]["repo_owner"] == ""
    assert not got[""]["is_valid_repo"]


def test_full_names_in_repo_health(spark):
    names = ["acme/widgets", "a/b/c", "acme/", "noslash", ""]
    rows = [event(event_id=str(i), repo_name=n) for i, n in enumerate(names)]
    health = marts.repo_health(staging.staged_events(events_frame(spark, rows))).collect()
    assert sorted(r["repo_full_name"] for r in health) == ["a/b", "acme/", "acme/widgets"]


def test_calendar_fields(spark):
    cases = [
        (dt.datetime(2024, 1, 1, 8, 59, 59, tzinfo=UTC), dt.date(2023, 12, 31), 2, False, False),
        (dt.datetime(2024, 1, 6, 9, 0, 0, tzinfo=UTC), dt.date(2023, 12, 31), 7, True, True),
        (dt.datetime(2024, 1, 7, 17, 59, 59, tzinfo=UTC), dt.date(2024, 1, 7), 1, True, True),
        (dt.datetime(2024, 2, 29, 18, 0, 0, tzinfo=UTC), dt.date(2024, 2, 25), 5, False, False),
    ]
    rows = [event(event_id=str(i), created_at=c[0]) for i, c in enumerate(cases)]
    stg = staging.staged_events(events_frame(spark, rows))
    got = {r["event_id"]: r for r in stg.collect()}
    for i, (ts, week, dow, business, weekend) in enumerate(cases):
        r = got[str(i)]
        assert r["event_week"] == week
        assert r["event_month"] == dt.date(ts.year, ts.month, 1)
        assert r["day_of_week"] == dow
        assert (9 <= r["event_hour"] <= 17) == business
        assert (r["day_of_week"] in (1, 7)) == weekend
    daily = {(r["stats_date"]): r for r in marts.daily_stats(stg).collect()}
    for i, (ts, _, _, business, weekend) in enumerate(cases):
        r = daily[ts.date()]
        assert r["business_hours_events"] == int(business)
        assert r["weekend_events"] == int(weekend)


def test_hour_is_utc_whatever_the_session_zone(spark):
    rows = [event(created_at=dt.datetime(2024, 1, 6, 23, 30, tzinfo=UTC))]
    df = events_frame(spark, rows)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        r = staging.staged_events(df).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (r["event_hour"], r["day_of_week"]) == (23, 7)


def test_staging_keeps_repeats_and_drops_only_missing_ids(spark):
    rows = [event(event_id="1"), event(event_id="1"), event(event_id=""),
            event(event_id=None), event(event_id="2", actor_login="", repo_name="")]
    out = staging.staged_events(events_frame(spark, rows)).collect()
    assert sorted(r["event_id"] for r in out) == ["1", "1", "2"]
    invalid = [r for r in out if r["event_id"] == "2"][0]
    assert not invalid["is_valid_actor"] and not invalid["is_valid_repo"]
    assert invalid["actor_type"] == "Human"


def test_timeline_breakdown(spark):
    logins = ["Copilot", "gemini[bot]", "dependabot[bot]", "snyk-bot", "alice", "bob"]
    rows = [event(event_id=str(i), actor_login=x) for i, x in enumerate(logins)]
    r = marts.ai_ratio_timeline(staging.staged_events(events_frame(spark, rows))).first()
    assert (r["total_events"], r["ai_events"], r["human_events"]) == (6, 2, 4)
    assert r["ai_percentage"] == 33.33
    assert (r["copilot_events"], r["dependabot_events"], r["human_only_events"]) == (1, 1, 2)
    assert r["claude_events"] == r["cursor_events"] == r["cicd_events"] == r["other_bot_events"] == 0


def test_daily_stats_laws(spark, medium):
    from forgepulse.plans import models
    rows = models.daily_stats(spark, medium).collect()
    shares = {}
    for r in rows:
        assert r["business_hours_events"] + r["off_hours_events"] == r["total_events"]
        assert r["weekend_events"] + r["weekday_events"] == r["total_events"]
        assert r["public_events"] + r["private_events"] == r["total_events"]
        shares[r["stats_date"]] = shares.get(r["stats_date"], 0.0) + r["event_type_share"]
    assert all(abs(v - 1.0) < 1e-9 for v in shares.values())


def test_agent_stats_sum_to_timeline(spark, medium):
    from forgepulse.plans import models
    agents = models.ai_agent_stats(spark, medium).collect()
    timeline = {r["event_date"]: r for r in models.ai_ratio_timeline(spark, medium).collect()}
    per_day = {}
    for r in agents:
        per_day[r["stats_date"]] = per_day.get(r["stats_date"], 0) + r["total_events"]
        assert r["actor_type"] in ("Claude", "Copilot", "Cursor", "CodeRabbit", "Lovable",
                                   "Gemini", "ChatGPT")
    for day, t in timeline.items():
        assert per_day.get(day, 0) == t["ai_events"]
        assert t["ai_events"] + t["human_events"] == t["total_events"]


def test_blend_share_and_preview(spark, medium):
    from forgepulse.operators import dashboards
    from forgepulse.plans import models
    stg = models.staged(spark, medium)
    blended = {r["stats_date"]: r for r in dashboards.blend_ai_ratio(
        marts.ai_agent_stats(stg), marts.daily_stats(stg)).collect()}
    timeline = {r["event_date"]: r for r in marts.ai_ratio_timeline(stg).collect()}
    assert set(blended) == set(timeline)
    for day, t in timeline.items():
        assert blended[day]["ai_events"] == t["ai_events"]
        assert blended[day]["total_events"] == t["total_events"]
    counts = stg.groupBy("actor_type").count()
    shares = dashboards.share_of_total(counts, "count").collect()
    assert abs(sum(r["share"] for r in shares) - 1.0) < 1e-9
    first = dashboards.preview(counts, 3, ["actor_type"]).collect()
    assert [r["actor_type"] for r in first] == sorted(r["actor_type"] for r in counts.collect())[:3]
