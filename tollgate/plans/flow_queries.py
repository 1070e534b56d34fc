"""Jobs over the landed files: parsing, the four gated jobs, the chain and its reports.

Functions that run jobs write into a fresh flow folder under the session's
shared folder and answer from what the zones hold afterwards.  Reports that
only need each line's fate use ``classify_chain``, which gives the same verdicts
in one projection without touching storage.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions import messages
from tollgate.functions.linecodec import encode_line, strip_line
from tollgate.operators import profiles
from tollgate.operators.gate import DATE_GATE, classify_chain
from tollgate.functions.rules import type_recover
from tollgate.plans.chain import run_chain
from tollgate.plans.jobs import extract_job
from tollgate.plans.layout import JOB_METRICS_FOLDER, FlowLayout, query_zone
from tollgate.plans.releases import DATA_SET, add_to_history, dated, read_history
from tollgate.plans.source_queries import classified_source, source_records
from tollgate.schema import JOB_METRICS_SCHEMA, RECORD_COLUMNS, table_path
from tollgate.session import ROWS_PER_FILE, new_workspace
from tollgate.sources.landing import parse_landing, read_extract, read_landing_lines
from tollgate.sources.messages import MessageLog, decode_records
from tollgate.sources.textfiles import parse_lines, read_delimited, write_delimited

ZONE_COLUMNS = ["line_id", *RECORD_COLUMNS]


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed-lines table of the folder."""
    return read_landing_lines(spark, table_path(tables_dir, "landing_lines"))


def landing_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every non-empty landed line, malformed ones flagged with their text."""
    return parse_landing(landed_lines(spark, tables_dir))


def _run(spark: SparkSession, tables_dir: str, name: str, stop_after: str | None = None, run_id: str = "run-1"):
    layout = FlowLayout(new_workspace(spark, name))
    reports = run_chain(spark, layout, landing_parse(spark, tables_dir), run_id, stop_after=stop_after)
    return layout, reports, run_id


def _outcomes(spark: SparkSession, parts: list[tuple[str, DataFrame]], extra: list[str] = ()) -> DataFrame:
    out = None
    for label, df in parts:
        piece = df.select("line_id", F.lit(label).alias("outcome"), *extra)
        out = piece if out is None else out.unionByName(piece)
    return out


def job_date_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the date gate and report each line's outcome from the stored zones."""
    layout, _, run_id = _run(spark, tables_dir, "job_date_gate", stop_after="date_gate")
    return _outcomes(
        spark,
        [
            ("accepted", layout.zone("raw").read(spark)),
            ("rejected", layout.zone("date_quarantine").read(spark)),
            ("unknown", layout.zone("date_unknown").read(spark)),
            ("malformed", layout.zone("malformed").read(spark)),
        ],
    )


def job_date_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the date gate and repair; report each quarantined line's outcome and date."""
    layout, _, run_id = _run(spark, tables_dir, "job_date_repair", stop_after="date_repair")
    return _outcomes(
        spark,
        [
            ("repaired", layout.zone("raw").read(spark, run_id, "date_repair")),
            ("dead", layout.zone("date_dead_letter").read(spark)),
        ],
        extra=["publicationDate"],
    )


def job_type_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the chain through the type gate; report each raw row's outcome."""
    layout, _, run_id = _run(spark, tables_dir, "job_type_gate", stop_after="type_gate")
    return _outcomes(
        spark,
        [
            ("accepted", layout.zone("master").read(spark)),
            ("rejected", layout.zone("type_quarantine").read(spark)),
            ("unknown", layout.zone("type_unknown").read(spark)),
        ],
    )


def job_type_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole chain; report each type-quarantined row's recovery outcome."""
    layout, _, run_id = _run(spark, tables_dir, "job_type_recovery")
    return _outcomes(
        spark,
        [
            ("recovered", layout.zone("master").read(spark, run_id, "type_recovery")),
            ("unrecovered", layout.zone("type_dead_letter").read(spark)),
        ],
    )


def job_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole chain and deliver the master zone as stored."""
    layout, _, _ = _run(spark, tables_dir, "job_chain")
    return layout.zone("master").read(spark).select(*ZONE_COLUMNS)


def deal_loads(lines: DataFrame, staging: str) -> tuple[DataFrame, list]:
    """``lines`` with their ``run``, dealt by export into the new folder ``staging``, and ``(run, load)`` of every export.

    An export is a folder of landed files.  Its run id follows from the folder's name.
    """
    load = F.regexp_replace(F.coalesce("path", F.lit("")), "/[^/]*$", "")
    dealt = lines.withColumn("load", load).withColumn("run", F.concat(F.lit("load-"), F.left(F.sha2("load", 256), F.lit(16))))
    dealt.write.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy("run").parquet(staging)
    staged = lines.sparkSession.read.schema(dealt.schema).parquet(staging)
    return staged, staged.select("run", "load").distinct().orderBy("load").collect()


def run_loads(spark: SparkSession, layout: FlowLayout, lines: DataFrame, staging: str) -> DataFrame:
    """Take each export in ``lines`` through the chain, one after another, into the same zones.

    An export that comes again changes nothing.  Returns ``run`` and ``load``
    (the folder), one row per export.  ``staging`` is as for ``deal_loads``.
    """
    staged, loads = deal_loads(lines, staging)
    for run, _ in loads:
        run_chain(spark, layout, parse_landing(staged.filter(F.col("run") == run)), run, next_load=True)
    return spark.createDataFrame(loads, "run string, load string")


def job_next_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run export after export into the same zones; deliver master with each row's export."""
    folder = new_workspace(spark, "job_next_load")
    layout = FlowLayout(folder)
    loads = run_loads(spark, layout, landed_lines(spark, tables_dir), f"{folder}/_staged_lines")
    run = F.regexp_extract(F.input_file_name(), "/run=([^/]+)/", 1)
    master = layout.zone("master").read(spark).withColumn("run", run)
    return master.join(loads, "run").select("line_id", "load", *RECORD_COLUMNS)


def job_chain_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the chain after the repair, resume it, then replay it whole, same run id.

    The master zone afterwards equals that of one clean run.
    """
    layout = FlowLayout(new_workspace(spark, "job_chain_replay"))
    landed = landing_parse(spark, tables_dir)
    run_chain(spark, layout, landed, "run-1", stop_after="date_repair")
    run_chain(spark, layout, landed, "run-1")
    run_chain(spark, layout, landed, "run-1")
    return layout.zone("master").read(spark).select(*ZONE_COLUMNS)


def master_by_sql(spark: SparkSession, tables_dir: str, view: str = "records", sql_text: str | None = None) -> DataFrame:
    """Run the whole chain, then a SQL text over the master zone as stored; by default all of its rows."""
    layout, _, _ = _run(spark, tables_dir, "master_by_sql")
    return query_zone(spark, layout.zone("master"), view, sql_text or f"SELECT {', '.join(ZONE_COLUMNS)} FROM {view}")


def job_verify_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read master back after the chain; list rows that entered through type recovery."""
    layout, _, _ = _run(spark, tables_dir, "job_verify_master")
    master = layout.zone("master").read(spark)
    master_rows = master.agg(F.count(F.lit(1))).scalar()
    return master.filter(type_recover(F.col("type"))).select("line_id", "type", master_rows.alias("master_rows"))


def read_job_reports(spark: SparkSession, layout: FlowLayout) -> DataFrame:
    """The completion rows of every finished job in the flow folder."""
    folders = layout.versions.folders(spark, JOB_METRICS_FOLDER)
    return spark.read.schema(JOB_METRICS_SCHEMA).parquet(*(f"{layout.root}/{folder}" for folder in folders))


def outcome_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per job of the chain with its stored counts by outcome."""
    layout, _, _ = _run(spark, tables_dir, "outcome_tally")
    return read_job_reports(spark, layout).select("job", "total", "accepted", "rejected", "unknown", "malformed")


def zone_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of every stored zone after a chain run, plus the landed lines.

    Each zone is read afresh from storage; the reads are labelled and counted in
    one grouped aggregation, and zones left empty report zero.
    """
    layout, _, _ = _run(spark, tables_dir, "zone_reconciliation")
    zones = [
        "raw",
        "date_quarantine",
        "date_dead_letter",
        "date_unknown",
        "master",
        "type_quarantine",
        "type_dead_letter",
        "type_unknown",
        "malformed",
    ]
    labelled = landing_parse(spark, tables_dir).select(F.lit("landing").alias("zone"))
    for name in zones:
        labelled = labelled.unionByName(layout.zone(name).read(spark).select(F.lit(name).alias("zone")))
    counts = labelled.groupBy("zone").agg(F.count(F.lit(1)).alias("rows"))
    names = spark.createDataFrame([(z,) for z in ["landing", *zones]], "zone string")
    return names.join(counts, "zone", "left").select("zone", F.coalesce(F.col("rows"), F.lit(0)).alias("rows"))


def classified_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty landed line with its fate in the chain, in one projection."""
    return classify_chain(landing_parse(spark, tables_dir))


def row_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed line's final zone and the repairs it went through."""
    return classified_landing(spark, tables_dir).select("line_id", "final_zone", "date_repaired", "type_recovered")


def dead_letter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dead-lettered line with the stage and the value that failed."""
    c = classified_landing(spark, tables_dir)
    z = F.col("final_zone")
    return c.filter(z.isin("date_dead_letter", "type_dead_letter")).select(
        "line_id",
        F.when(z == "date_dead_letter", "date").otherwise("type").alias("dead_letter"),
        F.when(z == "date_dead_letter", F.col("publicationDate")).otherwise(F.col("type")).alias("failed_value"),
    )


def master_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct master rows with how often each is stored."""
    master = classified_landing(spark, tables_dir).filter(F.col("final_zone") == "master")
    return profiles.row_copies(master)


def preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` date-quarantined lines with the smallest line ids."""
    tagged = DATE_GATE.tag(landing_parse(spark, tables_dir))
    return tagged.filter(F.col("outcome") == "rejected").orderBy("line_id").limit(n).select(*ZONE_COLUMNS)


def landing_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, skipped and malformed lines, and date gate verdicts.

    One scan and one partially aggregated shuffle: skipped lines are flagged and
    the rest parsed and tagged in the same stage, keeping their path.
    """
    lines = landed_lines(spark, tables_dir).select("path", "line")
    skipped = strip_line(F.col("line")) == ""
    flagged = lines.withColumn("_skipped", skipped)
    kept = parse_lines(flagged.filter(~F.col("_skipped")).select("path", "line"))
    tagged = DATE_GATE.tag(kept).select("path", F.lit(False).alias("_skipped"), "outcome")
    gone = flagged.filter(F.col("_skipped")).select("path", "_skipped", F.lit(None).cast("string").alias("outcome"))
    both = tagged.unionByName(gone)
    return both.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_skipped")).alias("skipped"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in ("malformed", "accepted", "rejected", "unknown")],
    )


def duplicate_landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed line texts stored two or more times, with copies and distinct files."""
    return (
        landed_lines(spark, tables_dir)
        .filter(F.col("line") != "")
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("path").alias("files"))
        .filter(F.col("copies") > 1)
    )


def metrics_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the chain, publishing one message per job, and read the messages back."""
    layout, _, _ = _run(spark, tables_dir, "metrics_publish")
    published = decode_records(MessageLog(path=layout.messages_path).read(spark))
    job, _, _ = messages.parse_columns(F.col("topic"), F.col("value"))
    return published.select(job.alias("job"), "topic", "key", "value")


def source_to_master(spark: SparkSession, tables_dir: str, run_id: str = "run-1") -> DataFrame:
    """Extract the source table to landing text, run the chain, deliver master."""
    layout = FlowLayout(new_workspace(spark, "source_to_master"))
    landing_path = extract_job(spark, source_records(spark, tables_dir), layout, run_id)
    run_chain(spark, layout, read_extract(spark, landing_path), run_id)
    return layout.zone("master").read(spark).select(*RECORD_COLUMNS)


def current_release(master: DataFrame) -> DataFrame:
    """For every data set of ``master`` the distinct rows of its latest publication day.

    A data set is a combination of type, freq, px, r and ps, NULL equal to NULL.  Days are
    compared as text.  Differing rows of the same day all stay.
    """
    latest = F.max("publication_day").over(Window.partitionBy(*DATA_SET))
    return dated(master).withColumn("latest", latest).filter("publication_day = latest").drop("latest")


def job_current_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the source table to master and publish its current release as a zone of its own."""
    target = f"{new_workspace(spark, 'job_current_release')}/release"
    current_release(source_to_master(spark, tables_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def job_release_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the source table to master and keep all its publications, each with the day it was superseded."""
    layout = FlowLayout(new_workspace(spark, "job_release_history"))
    add_to_history(spark, layout, source_to_master(spark, tables_dir))
    return read_history(spark, layout)


def job_extract(spark: SparkSession, tables_dir: str, sep: str = ",", n_files: int | None = None) -> DataFrame:
    """Land the source table as headerless text and return the lines as landed, one per source row.

    Every split of the source table is copied by its own task into its own files;
    ``n_files`` gathers the rows in that many files instead.
    """
    layout = FlowLayout(new_workspace(spark, "job_extract"))
    landed = extract_job(spark, source_records(spark, tables_dir), layout, "extract", sep=sep, n_files=n_files)
    return read_delimited(spark, landed, sep=sep).select(encode_line(sep).alias("line"))


def landing_write(spark: SparkSession, tables_dir: str, sep: str = "|", n_files: int = 4) -> DataFrame:
    """Land the source table with ``sep`` into ``n_files`` files and read it back."""
    path = f"{new_workspace(spark, 'landing_write')}/landing"
    write_delimited(source_records(spark, tables_dir), path, sep=sep, n_files=n_files)
    return read_delimited(spark, path, sep=sep)


def chain_counts(classified: DataFrame) -> DataFrame:
    """Counts of every outcome of the chain over rows tagged by ``classify_chain``."""
    g, r, t, v = (F.col(c) for c in ("date_gate", "date_repair", "type_gate", "type_recovery"))
    labels = [
        ("total", F.lit(True)),
        ("date_accepted", g == "accepted"),
        ("date_rejected", g == "rejected"),
        ("date_null", g == "unknown"),
        ("date_repaired", r == "repaired"),
        ("date_dead", r == "dead"),
        ("type_accepted", t == "accepted"),
        ("type_rejected", t == "rejected"),
        ("type_null", t == "unknown"),
        ("type_recovered", v == "recovered"),
        ("type_unrecovered", v == "unrecovered"),
        ("master", F.col("final_zone") == "master"),
    ]
    agg = classified.agg(*[F.count_if(cond).alias(name) for name, cond in labels])
    return agg.select(
        F.inline(F.array(*[F.struct(F.lit(name).alias("outcome"), F.col(name).alias("rows")) for name, _ in labels]))
    )


def metrics_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four job messages of an end-to-end run over the source table."""
    c = classified_source(spark, tables_dir)
    g, r, t, v = (F.col(x) for x in ("date_gate", "date_repair", "type_gate", "type_recovery"))
    wide = c.agg(
        F.count_if(g == "accepted").alias("date_accepted"),
        F.count_if(g == "rejected").alias("date_rejected"),
        F.count_if(r == "repaired").alias("date_repaired"),
        F.count_if(t == "accepted").alias("type_accepted"),
        F.count_if(t == "rejected").alias("type_rejected"),
        F.count_if(v == "recovered").alias("type_recovered"),
        F.count_if(v == "unrecovered").alias("type_unrecovered"),
    )
    rows = wide.select(
        F.inline(
            F.array(
                F.struct(F.lit("date_gate").alias("job"), F.col("date_accepted").alias("a"), F.col("date_rejected").alias("b")),
                F.struct(F.lit("date_repair").alias("job"), F.col("date_repaired").alias("a"), (F.col("date_rejected") - F.col("date_repaired")).alias("b")),
                F.struct(F.lit("type_gate").alias("job"), F.col("type_accepted").alias("a"), F.col("type_rejected").alias("b")),
                F.struct(F.lit("type_recovery").alias("job"), F.col("type_recovered").alias("a"), F.col("type_unrecovered").alias("b")),
            )
        )
    )
    return rows.select("job", messages.render_column(F.col("job"), F.col("a"), F.col("b")).alias("value"))

