"""Jobs that change zones which earlier loads have filled, over the landed files of a folder."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.plans.chain import run_chain
from tollgate.plans.flow_queries import deal_loads, landed_lines, landing_parse, run_loads
from tollgate.plans.landing_sql import CLASSIFIED_SQL
from tollgate.plans.layout import FlowLayout
from tollgate.plans.loads import REDRIVE, redrive_dead_letters, run_changed_load, withdraw_load
from tollgate.schema import RECORD_COLUMNS, RECORD_SCHEMA
from tollgate.session import new_workspace
from tollgate.sources.landing import parse_landing
from tollgate.sources.textfiles import parse_lines


def job_load_withdraw(spark: SparkSession, tables_dir: str, load: str = "/landing_zone/trade_export_rerun") -> DataFrame:
    """Take one export back out of all zones; per zone the rows that left and those that remain."""
    folder = new_workspace(spark, "job_load_withdraw")
    layout = FlowLayout(folder)
    loads = run_loads(spark, layout, landed_lines(spark, tables_dir), f"{folder}/_staged_lines")
    run = loads.filter(F.col("load") == load).first()
    return withdraw_load(spark, layout, run.run if run else "")


# The rows of every zone, from the export to withdraw and from the others.
LOAD_WITHDRAW_SQL = f"""
WITH c AS (SELECT *, regexp_replace(path, '/[^/]*$', '') = '/landing_zone/trade_export_rerun' AS gone FROM ({CLASSIFIED_SQL})),
z AS (
  SELECT gone, unnest([
    CASE WHEN date_gate = 'accepted' OR date_repair = 'repaired' THEN 'raw' END,
    CASE WHEN date_gate = 'rejected' THEN 'date_quarantine' END,
    CASE WHEN type_gate = 'rejected' THEN 'type_quarantine' END, final_zone]) AS zone FROM c
)
SELECT n.zone, count(*) FILTER (WHERE gone) AS removed, count(*) FILTER (WHERE NOT gone) AS remaining
FROM (SELECT unnest(['raw', 'date_quarantine', 'date_dead_letter', 'date_unknown', 'master', 'type_quarantine', 'type_dead_letter', 'type_unknown', 'malformed']) AS zone) n
LEFT JOIN z USING (zone) GROUP BY n.zone
"""


# The later schema of the export: a wider count, and the place of each line.
LATER_RECORDS = T.StructType([T.StructField(f.name, T.LongType() if f.name == "TotalRecords" else f.dataType, True) for f in RECORD_SCHEMA])
LATER_ROWS = T.StructType([*LATER_RECORDS, *(T.StructField(n, T.StringType() if n == "path" else T.LongType(), True) for n in ("line_id", "path", "line_no"))])


def job_schema_change(spark: SparkSession, tables_dir: str, old_load: str = "/landing_zone/trade_export") -> DataFrame:
    """Take in exports of which all but one have the later schema; master with the rows of all as one table."""
    folder = new_workspace(spark, "job_schema_change")
    old, later = FlowLayout(folder), FlowLayout(folder, LATER_ROWS)
    staged, loads = deal_loads(landed_lines(spark, tables_dir), f"{folder}/_staged_lines")
    for run, load in loads:
        lines = staged.filter(F.col("run") == run)
        if load == old_load:
            run_changed_load(spark, old, parse_landing(lines), run)
        else:
            run_changed_load(spark, later, parse_lines(lines.select("line_id", "path", "line_no", "line"), schema=LATER_RECORDS), run)
    master = later.zone("master").read_merged(spark)
    return master.select("line_id", *RECORD_COLUMNS, "path", "line_no")


def at_midnight(date: Column) -> Column:
    """Year-first date-times moved to midnight; all other text stays."""
    return F.regexp_replace(date, "([0-9]{4}-[0-9]{2}-[0-9]{2})T[0-9]{2}:[0-9]{2}:[0-9]{2}", "$1T00:00:00")


def job_dead_letter_redrive(spark: SparkSession, tables_dir: str, repair: Callable[[Column], Column] = at_midnight) -> DataFrame:
    """Run the chain, then send its dead-lettered dates through again under another repair; where each row rests now."""
    layout = FlowLayout(new_workspace(spark, "job_dead_letter_redrive"))
    run_chain(spark, layout, landing_parse(spark, tables_dir), "run-1")
    redrive_dead_letters(spark, layout, repair, "midnight")
    found = None
    for zone in ("date_dead_letter", "type_unknown", "type_dead_letter", "master"):
        rows = layout.zone(zone).read(spark, f"run-1{REDRIVE}midnight").select("line_id", F.lit(zone).alias("final_zone"), "publicationDate")
        found = rows if found is None else found.union(rows)
    return found


DEAD_LETTER_REDRIVE_SQL = f"""
WITH d AS (
  SELECT line_id, type, regexp_replace(publicationDate, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}', '\\1T00:00:00', 'g') AS publicationDate
  FROM ({CLASSIFIED_SQL}) WHERE final_zone = 'date_dead_letter'
)
SELECT line_id, CASE
         WHEN NOT regexp_matches(publicationDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T00:00:00') THEN 'date_dead_letter'
         WHEN type IS NULL THEN 'type_unknown'
         WHEN regexp_matches(type, '[-0-9_a-z]') AND NOT regexp_matches(type, '-[0-9]{{2}}') THEN 'type_dead_letter'
         ELSE 'master' END AS final_zone, publicationDate
FROM d
"""
