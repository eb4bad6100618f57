"""Tiny hourly archive files written by the tests (all content is made up)."""

from __future__ import annotations

import gzip
import json
import os


def line(event_id, created_at, login="alice", repo="acme/widgets", kind="PushEvent", **extra):
    obj = {"id": event_id, "type": kind, "actor": {"id": 7, "login": login},
           "repo": {"id": 9, "name": repo}, "payload": {"size": 1}, "public": True,
           "created_at": created_at}
    obj.update(extra)
    return json.dumps(obj)


def write_file(folder: str, name: str, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        for text in lines:
            f.write(text + "\n")
    return path


def day_files(folder: str, day: str, hours: list[int], per_hour: int = 3, start_id: int = 1,
              padded: bool = True) -> int:
    """Write ``per_hour`` good lines for each hour of ``day``; returns the next id."""
    n = start_id
    for h in hours:
        name = f"{day}-{h:02d}.json.gz" if padded else f"{day}-{h}.json.gz"
        lines = []
        for _ in range(per_hour):
            lines.append(line(str(n), f"{day}T{h:02d}:{n % 60:02d}:00Z", login=f"user{n % 4}"))
            n += 1
        write_file(folder, name, lines)
    return n
