"""Tables that change all at once and keep their earlier versions.

A table is a folder of Parquet partitions. Each change writes its rows into a
new folder below ``_changes``, where no reader looks, and then adds one small
file below ``_versions`` that lists the partitions of the new version. That file
appears by a single rename, so a reader sees all rows of one version, also when
a job stops half-way, and two jobs cannot both add the same version. Nothing is
moved or deleted: earlier versions stay readable and can be brought back.

A folder of plain partitions without such a list is a table at version 0.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from forgepulse.functions.calendar import DateLike, as_date
from forgepulse.sources.storage import Storage

VERSIONS, CHANGES = "_versions", "_changes"
# The whole of a table without partitions.
WHOLE = ""


def key_of(value: DateLike) -> str:
    return value if value == WHOLE else as_date(value).isoformat()


class VersionedTable:
    """A folder of Parquet partitions by date (or one part, without ``partition_by``)."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = "event_date"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.storage = Storage(spark)

    # Reading

    def _version_file(self, version: int) -> str:
        return f"{self.path}/{VERSIONS}/{version:010d}.json"

    def latest(self) -> int:
        """The number of the version in force."""
        names = self.storage.list_files(f"{self.path}/{VERSIONS}")
        return max((int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit()), default=0)

    def _record(self, version: int) -> dict:
        text = self.storage.read_text(self._version_file(version))
        if text:
            return json.loads(text)
        if version:
            raise LookupError(f"{self.path} has no version {version}")
        if self.partition_by is None:
            return {"changes": [], "parts": {WHOLE: "."} if self.storage.list_files(self.path) else {}}
        prefix = f"{self.partition_by}="
        return {"changes": [], "parts": {name[len(prefix):]: name for name in self.storage.list_dirs(self.path) if name.startswith(prefix)}}

    def parts(self, version: int | None = None) -> dict[str, str]:
        """The folder of each partition, below the table's own, by date."""
        return self._record(self.latest() if version is None else version)["parts"]

    def dates(self, version: int | None = None) -> list[dt.date]:
        """Dates that have rows (from the version's list, without a scan)."""
        found = []
        for key in self.parts(version):
            try:
                found.append(dt.date.fromisoformat(key))
            except ValueError:
                continue
        return sorted(found)

    def read(self, schema: T.StructType | None = None, version: int | None = None) -> DataFrame:
        """All rows of one version, the latest unless given."""
        folders = list(self.parts(version).values())
        if not folders:
            if schema is None:
                raise LookupError(f"{self.path} has no rows to take column types from")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        if self.partition_by is None:
            return reader.parquet(*[f"{self.path}/{folder}" for folder in folders])
        # Plain partitions lie one level higher than those of changes.
        changed = [f for f in folders if f.startswith(CHANGES)]
        frames = [reader.option("basePath", base).parquet(*[f"{self.path}/{f}" for f in group]).drop("change")
                  for base, group in ((self.path, [f for f in folders if f not in set(changed)]), (f"{self.path}/{CHANGES}", changed)) if group]
        return reduce(DataFrame.unionByName, frames)

    # Changing

    def stage(self, rows: DataFrame) -> str:
        """Write the rows of a change, which no reader sees yet; the change's name."""
        change = f"c{uuid.uuid4().hex[:16]}"
        writer = rows.write.partitionBy(self.partition_by) if self.partition_by else rows.write
        writer.parquet(f"{self.path}/{CHANGES}/change={change}")
        return change

    def staged(self, change: str) -> dict[str, str]:
        """The partitions that a change has rows for."""
        folder = f"{CHANGES}/change={change}"
        if self.partition_by is None:
            return {WHOLE: folder}
        prefix = f"{self.partition_by}="
        return {name[len(prefix):]: f"{folder}/{name}" for name in self.storage.list_dirs(f"{self.path}/{folder}") if name.startswith(prefix)}

    def publish(self, parts: dict[str, str | None], name: str | None = None, whole: bool = False) -> int:
        """Put ``parts`` in force in one step; the new version's number.

        A folder of None drops the partition. Other partitions stay, unless the
        parts are the ``whole`` table. A change whose ``name`` is in a version
        already is not repeated, so a restarted job may call this again. If
        another job publishes at the same time, this one follows on its version.
        """
        while True:
            latest = self.latest()
            record = self._record(latest)
            if name and name in record["changes"]:
                return latest
            kept = {} if whole else record["parts"]
            now = {key: folder for key, folder in {**kept, **parts}.items() if folder is not None}
            if latest == 0:
                # From here on version 0 is what the folder held before.
                self.storage.write_text(self._version_file(0), json.dumps(record, sort_keys=True), overwrite=False)
            text = json.dumps({"changes": record["changes"] + ([name] if name else []), "parts": now}, sort_keys=True)
            if self.storage.write_text(self._version_file(latest + 1), text, overwrite=False):
                return latest + 1

    def replace(self, rows: DataFrame) -> int:
        """Make ``rows`` the whole table."""
        change = self.stage(rows)
        return self.publish(self.staged(change), change, whole=True)

    def drop(self, dates: list[DateLike]) -> int:
        """Remove whole dates; the version in force if it has none of them."""
        present = self.parts()
        gone = {key_of(d): None for d in dates if key_of(d) in present}
        return self.publish(gone) if gone else self.latest()

    def restore(self, version: int) -> int:
        """Bring back an earlier version, as a new one that is equal to it."""
        return self.publish(dict(self.parts(version)), whole=True)

    def unused_folders(self, keep: int = 30) -> list[str]:
        """Partition folders that none of the latest ``keep`` versions reads.

        They can be deleted once nobody needs the versions before.
        """
        latest = self.latest()
        used = {folder for v in range(max(0, latest - keep + 1), latest + 1) for folder in self.parts(v).values()}
        past = {folder for v in range(0, max(0, latest - keep + 1)) for folder in self.parts(v).values()}
        return sorted(f"{self.path}/{folder}" for folder in past - used)


def changed_dates(table: VersionedTable, before: int, after: int) -> list[dt.date]:
    """Dates whose partition differs between two versions of a table."""
    old, new = table.parts(before), table.parts(after)
    return sorted(as_date(key) for key in old.keys() | new.keys() if old.get(key) != new.get(key))


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A table by its path: the latest version if it keeps versions, else its Parquet files."""
    table = VersionedTable(spark, path)
    if table.storage.exists(f"{table.path}/{VERSIONS}"):
        return table.read(schema)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)
