"""Zones: folders of one format that runs of the jobs create and append to.

Each run of a job writes into its own sub-folder ``run=<run id>/job=<job>`` of the
zone.  A replay of the same run id overwrites only that sub-folder, so a job can be
re-run after a stop without losing or doubling rows, and an append happens at most
once per run id.  Creating a zone that already holds another run's data fails and
changes nothing.  Readers take the zone whole, or the rows of one run.  Rows that the flow
took back or replaced (see ``tollgate.sources.versions``) stay stored and are not read.
"""

import functools
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tollgate.session import avro_format
from tollgate.sources import fs
from tollgate.sources.textfiles import read_delimited, write_delimited
from tollgate.sources.versions import Version, Versions


class ZoneConflictError(RuntimeError):
    """A create found data of another run in the zone."""


class SchemaConflictError(RuntimeError):
    """A column has types that no common type holds without loss."""


# Types that hold all values of another one.
WIDER = {("int", "bigint"), ("float", "double"), ("smallint", "int"), ("smallint", "bigint")}


def merged_schema(first: T.StructType, second: T.StructType) -> T.StructType:
    """The columns of both schemas, each with the wider of its types; raises if neither type holds the other."""
    fields = {f.name: f for f in first}
    for new in second:
        old = fields.setdefault(new.name, new)
        kinds = old.dataType.simpleString(), new.dataType.simpleString()
        if kinds in WIDER:
            fields[new.name] = new
        elif kinds[0] != kinds[1] and kinds[::-1] not in WIDER:
            raise SchemaConflictError(f"column {new.name} is {kinds[0]} in one schema and {kinds[1]} in the other")
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in fields.values()])


@dataclass(frozen=True)
class Zone:
    """A storage zone: root folder, file format and record schema.

    ``fmt`` is ``text`` (headerless delimited text in the landing format),
    ``avro`` or ``parquet``.
    """

    name: str
    root: str
    fmt: str
    schema: T.StructType

    @property
    def versions(self) -> Versions:
        return Versions(self.root.rpartition("/")[0])

    @property
    def folder(self) -> str:
        """The zone's folder within that of its flow."""
        return self.root.rpartition("/")[2]

    def run_path(self, spark: SparkSession, run_id: str, job: str) -> str:
        return f"{self.versions.flow}/{self.versions.current(spark).job_folder(self.folder, run_id, job)}"

    def other_runs(self, spark: SparkSession, run_id: str) -> list[str]:
        """Sub-folders of the zone holding data that is not this run's."""
        others = []
        if fs.holds_data(spark, self.root, skip=tuple(fs.child_dirs(spark, self.root))):
            others.append(self.root)
        retired = self.versions.current(spark).retired
        for child in fs.child_dirs(spark, self.root):
            gone = tuple(folder.rpartition("/")[2] for folder in retired if folder.startswith(f"{self.folder}/{child}/"))
            if child != f"run={run_id}" and fs.holds_data(spark, f"{self.root}/{child}", skip=gone):
                others.append(child)
        return others

    def _write(self, spark: SparkSession, df: DataFrame, path: str) -> None:
        out = df.select(*[f.name for f in self.schema.fields])
        if self.fmt == "text":
            write_delimited(out, path, mode="overwrite")
        elif self.fmt == "avro":
            out.write.mode("overwrite").format(avro_format(spark)).save(path)
        else:
            out.write.mode("overwrite").parquet(path)

    def append(self, spark: SparkSession, df: DataFrame, run_id: str, job: str) -> None:
        """Add ``df`` to the zone, once per run id and job."""
        self._write(spark, df, self.run_path(spark, run_id, job))

    def read(self, spark: SparkSession, run_id: str | None = None, job: str | None = None) -> DataFrame:
        """The zone as stored, read afresh: whole, or what the run ``run_id`` (or one job of it) wrote."""
        version = self.versions.current(spark)
        if job is not None:
            return self.read_folders(spark, [version.job_folder(self.folder, run_id, job)])
        if version != Version():
            return self.read_folders(spark, self.versions.folders(spark, self.folder, run_id, version))
        return self.read_folders(spark, [self.folder if run_id is None else f"{self.folder}/run={run_id}"])

    def stored_schema(self, spark: SparkSession) -> T.StructType:
        """The columns of all runs as their files hold them; that of the zone where text files hold none."""
        folders = [] if self.fmt == "text" else self.versions.folders(spark, self.folder)
        reader = spark.read.format(avro_format(spark) if self.fmt == "avro" else self.fmt)
        return functools.reduce(merged_schema, (reader.load(f"{self.versions.flow}/{folder}").schema for folder in folders), T.StructType([])) or self.schema

    def read_merged(self, spark: SparkSession) -> DataFrame:
        """The whole zone as one table, whatever the schemas of its runs: columns that a run lacks are NULL in its rows."""
        return replace(self, schema=self.stored_schema(spark)).read(spark)

    def read_folders(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        """The rows in some folders of the zone, given by their names within the flow's folder."""
        paths = [path for path in (f"{self.versions.flow}/{folder}" for folder in folders) if fs.exists(spark, path)]
        if not paths:
            return spark.createDataFrame([], self.schema)
        if self.fmt == "text":
            return read_delimited(spark, paths, self.schema)
        reader = spark.read.schema(self.schema).option("recursiveFileLookup", "true")
        return reader.format(avro_format(spark) if self.fmt == "avro" else "parquet").load(paths)
