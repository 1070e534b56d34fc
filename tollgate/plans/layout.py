"""Where a flow keeps its zones, job metrics and message log."""

from dataclasses import dataclass

from pyspark.sql import types as T

from tollgate.schema import MALFORMED_SCHEMA, RECORD_SCHEMA, ZONE_SCHEMA
from tollgate.sources import fs
from tollgate.sources.versions import Versions
from tollgate.sources.zones import Zone

JOB_METRICS_FOLDER = "_jobs"

# Zone name -> storage format.  Text zones use the landing line format.
ZONE_FORMATS = {
    "landing": "text",
    "raw": "avro",
    "date_quarantine": "text",
    "date_dead_letter": "text",
    "date_unknown": "text",
    "malformed": "parquet",
    "master": "parquet",
    "type_quarantine": "avro",
    "type_dead_letter": "avro",
    "type_unknown": "avro",
}


@dataclass(frozen=True)
class FlowLayout:
    """Folder layout of one flow: ``<root>/<zone>``, ``<root>/_jobs``, ``<root>/_messages``.

    ``schema`` is that of the rows which the jobs of a run write and read back.
    """

    root: str
    schema: T.StructType = ZONE_SCHEMA

    def zone(self, name: str) -> Zone:
        if name == "landing":
            schema = RECORD_SCHEMA
        elif name == "malformed":
            schema = MALFORMED_SCHEMA
        else:
            schema = self.schema
        return Zone(name, f"{self.root}/{name}", ZONE_FORMATS[name], schema)

    @property
    def job_metrics_path(self) -> str:
        return f"{self.root}/{JOB_METRICS_FOLDER}"

    @property
    def versions(self) -> Versions:
        return Versions(self.root)

    @property
    def messages_path(self) -> str:
        return f"{self.root}/_messages"


def zone_sql(spark, layout: FlowLayout, sql_text: str, zones: tuple[str, ...] = tuple(ZONE_FORMATS)):
    """Run ``sql_text`` over stored zones, each registered as a view named after it.

    Views read the zones afresh from storage, so a query sees what the jobs wrote.
    """
    for name in zones:
        layout.zone(name).read(spark).createOrReplaceTempView(name)
    return spark.sql(sql_text)


def query_zone(spark, zone: Zone, view: str, sql_text: str):
    """Run ``sql_text`` over one stored zone, read afresh and registered as ``view``.

    A zone that does not exist raises an error instead of giving no rows.
    """
    if not fs.exists(spark, zone.root):
        raise FileNotFoundError(f"zone {zone.name} has not been written: {zone.root}")
    zone.read(spark).createOrReplaceTempView(view)
    return spark.sql(sql_text)
