"""Repository health scores on single repo-days built from event counts."""

import pytest

from forgepulse.operators import marts, staging

from .builders import event, events_frame

KINDS = ["PushEvent", "PullRequestEvent", "IssueCommentEvent", "WatchEvent", "ForkEvent",
         "CreateEvent"]

# Counts by kind, then activity, diversity, consistency, overall, status.
CASES = {
    "h1": ([600, 0, 0, 0, 0, 0], 100, 20.0, None, None, "Critical"),
    "h2": ([0, 0, 0, 1, 8, 0], 20, 0.0, 0.0, 8.0, "Critical"),
    "h3": ([1, 8, 0, 0, 0, 0], 20, 40.0, 0.0, 20.0, "At Risk"),
    "h4": ([3, 1, 0, 0, 0, 0], 20, 40.0, 29.289322, 28.79, "At Risk"),
    "h5": ([100, 1, 1, 0, 0, 0], 80, 60.0, 0.0, 50.0, "Moderate"),
    "h6": ([4, 4, 2, 0, 0, 0], 40, 60.0, 65.358984, 53.61, "Moderate"),
    "h7": ([40, 40, 40, 0, 0, 0], 80, 60.0, 100.0, 80.0, "Healthy"),
    "h8": ([0, 0, 0, 2, 2, 0], 20, 0.0, 100.0, 38.0, "At Risk"),
    "h9": ([10, 20, 0, 0, 0, 30], 60, 40.0, 50.0, 51.0, "Moderate"),
    "h10": ([100, 100, 100, 100, 100, 0], 100, 100.0, 100.0, 100.0, "Healthy"),
}


@pytest.fixture(scope="module")
def health(spark):
    rows = []
    n = 0
    for case, (counts, *_rest) in CASES.items():
        for kind, count in zip(KINDS, counts):
            for _ in range(count):
                n += 1
                rows.append(event(event_id=str(n), event_type=kind, repo_name=f"acme/{case}",
                                  actor_login=f"user{n % 3}"))
    stg = staging.staged_events(events_frame(spark, rows))
    return {r["repo_name"]: r for r in marts.repo_health(stg).collect()}


@pytest.mark.parametrize("case", sorted(CASES))
def test_health_case(health, case):
    _, activity, diversity, consistency, overall, status = CASES[case]
    r = health[case]
    assert r["activity_score"] == activity
    assert r["diversity_score"] == pytest.approx(diversity)
    if consistency is None:
        assert r["consistency_score"] is None
    else:
        assert r["consistency_score"] == pytest.approx(consistency, abs=1e-6)
    if overall is None:
        assert r["overall_health_score"] is None
    else:
        assert r["overall_health_score"] == pytest.approx(overall)
    assert r["health_status"] == status


def test_days_with_pushes_and_contributors(health):
    assert health["h1"]["days_with_pushes"] == 1
    assert health["h2"]["days_with_pushes"] == 0
    # Distinct actors are summed per type, so one person can count more than once.
    assert health["h10"]["total_contributor_activity"] == 15
