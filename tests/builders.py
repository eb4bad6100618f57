"""Small event tables built inside the tests."""

from __future__ import annotations

import datetime as dt

from forgepulse.schemas import EVENT_TABLE

UTC = dt.timezone.utc
LOADED = dt.datetime(2024, 1, 31, 12, 0, tzinfo=UTC)


def event(event_id="1", event_type="PushEvent", actor_login="alice", repo_name="acme/widgets",
          created_at=dt.datetime(2024, 1, 6, 9, 0, tzinfo=UTC), event_date=None, payload="{}",
          public=True, repo_owner=None):
    if event_date is None and created_at is not None:
        event_date = created_at.astimezone(UTC).date()
    if repo_owner is None:
        repo_owner = repo_name.split("/")[0] if repo_name and "/" in repo_name else ""
    return (event_id, event_type, actor_login, repo_name, repo_owner, created_at, event_date,
            payload, public, LOADED)


def events_frame(spark, rows):
    return spark.createDataFrame(rows, EVENT_TABLE)
