"""Which run folders of a flow count.

Every job of a run writes folders of its own: ``<zone>/run=<run>/job=<job>``.  Taking a load back, or
replacing rows of a zone, changes none of them.  Instead a new version of one small table says
which folders are retired and which runs are staged, that is, seen by their own jobs only.  A version
is a folder of its own that counts once it is complete, so a change of any number of zones
takes effect in one moment, or not at all if it was stopped.  A flow without versions
has no such folder, and all its runs count.

One change at a time: two that start from the same version would undo each other.
"""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tollgate.sources import fs

_VERSION = "state string, run string, folder string"


@dataclass(frozen=True)
class Version:
    """``retired`` folders, and by ``staged`` run the folders that it replaces once it is published."""

    retired: frozenset[str] = frozenset()
    staged: dict[str, frozenset[str]] = field(default_factory=dict)

    def job_folder(self, zone: str, run_id: str, job: str) -> str:
        """Where a job writes its rows of a zone: after it was taken back, in a further folder."""
        folder, turn = f"{zone}/run={run_id}/job={job}", 1
        while folder in self.retired:
            turn += 1
            folder = f"{zone}/run={run_id}/job={job}-{turn}"
        return folder


class Versions:
    """The versions of the flow whose zones lie in the folder ``flow``."""

    def __init__(self, flow: str):
        self.flow, self.root = flow, f"{flow}/_versions"

    def current(self, spark: SparkSession) -> Version:
        complete = [name for name in sorted(fs.child_dirs(spark, self.root)) if fs.exists(spark, f"{self.root}/{name}/_SUCCESS")]
        if not complete:
            return Version()
        retired, staged = set(), {}
        for state, run, folder in spark.read.schema(_VERSION).parquet(f"{self.root}/{complete[-1]}").collect():
            if state == "retired":
                retired.add(folder)
            else:
                staged.setdefault(run, set()).update([folder] if folder else [])
        return Version(frozenset(retired), {run: frozenset(folders) for run, folders in staged.items()})

    def _write(self, spark: SparkSession, version: Version) -> None:
        rows = [("retired", None, folder) for folder in sorted(version.retired)]
        rows += [("staged", run, folder) for run, folders in version.staged.items() for folder in [None, *sorted(folders)]]
        number = len(fs.child_dirs(spark, self.root))
        spark.createDataFrame(rows, _VERSION).coalesce(1).write.parquet(f"{self.root}/{number:08d}-{uuid.uuid4().hex}")

    def folders(self, spark: SparkSession, zone: str, run_id: str | None = None, version: Version | None = None) -> list[str]:
        """The folders of a zone that count, below ``flow``: of all published runs, or of one run."""
        version = version or self.current(spark)
        found = []
        for run in fs.child_dirs(spark, f"{self.flow}/{zone}") if run_id is None else [f"run={run_id}"]:
            if run_id is not None or run.removeprefix("run=") not in version.staged:
                found += [f"{zone}/{run}/{job}" for job in fs.child_dirs(spark, f"{self.flow}/{zone}/{run}")]
        return [folder for folder in found if folder not in version.retired]

    def retire(self, spark: SparkSession, folders: list[str]) -> None:
        """From now on, ``folders`` do not count."""
        now = self.current(spark)
        if not now.retired.issuperset(folders):
            self._write(spark, Version(now.retired.union(folders), now.staged))

    def stage(self, spark: SparkSession, replacing: dict[str, list[str]]) -> dict[str, list[str]]:
        """Keep runs apart until they are published, when they take the place of the folders given for each.

        Returns the same; for runs that are staged already, the folders of the first call.
        """
        now = self.current(spark)
        staged = {run: frozenset(folders) for run, folders in replacing.items()} | now.staged
        if staged != now.staged:
            self._write(spark, Version(now.retired, staged))
        return {run: sorted(staged[run]) for run in replacing}

    def publish(self, spark: SparkSession, runs: Iterable[str]) -> None:
        """Show staged runs and retire what they replace, all at once."""
        now, runs = self.current(spark), set(runs)
        if shown := runs & set(now.staged):
            others = {run: folders for run, folders in now.staged.items() if run not in runs}
            self._write(spark, Version(now.retired.union(*(now.staged[run] for run in shown)), others))
