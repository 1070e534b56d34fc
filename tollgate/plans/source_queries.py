"""Jobs over the source table: rule filters, counts, profiles and sink round trips.

Each function takes the session and the folder holding the input tables, reads
``trade_records`` and returns a DataFrame.  Sink functions write into a fresh
folder under the session's shared folder and return what storage gives back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions import rules
from tollgate.operators import profiles, reporters
from tollgate.operators.gate import classify_chain
from tollgate.operators.sketches import column_sketches, distinct_estimates
from tollgate.plans import sinks
from tollgate.schema import RECORD_COLUMNS, RECORD_SCHEMA, table_path
from tollgate.session import new_workspace


def source_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source table with its declared schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(table_path(tables_dir, "trade_records"))


def _date_accepted(df: DataFrame) -> DataFrame:
    return df.filter(rules.date_ok(F.col("publicationDate")))


def _date_rejected(df: DataFrame) -> DataFrame:
    pd = F.col("publicationDate")
    return df.filter(pd.isNotNull() & ~rules.date_ok(pd))


def _type_accepted(df: DataFrame) -> DataFrame:
    return df.filter(~rules.type_bad(F.col("type")))


def _type_rejected(df: DataFrame) -> DataFrame:
    return df.filter(rules.type_bad(F.col("type")))


def date_accept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose publication date holds a year-first midnight date."""
    return _date_accepted(source_records(spark, tables_dir))


def date_reject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a non-NULL publication date that fails the date rule."""
    return _date_rejected(source_records(spark, tables_dir))


def type_accept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose type holds none of the forbidden characters (NULL types excluded)."""
    return _type_accepted(source_records(spark, tables_dir))


def type_reject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose type holds a forbidden character."""
    return _type_rejected(source_records(spark, tables_dir))


def type_recoverable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-rejected rows that the recovery rule readmits, unchanged."""
    return _type_rejected(source_records(spark, tables_dir)).filter(rules.type_recover(F.col("type")))


def type_unrecoverable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-rejected rows that the recovery rule does not readmit."""
    return _type_rejected(source_records(spark, tables_dir)).filter(~rules.type_recover(F.col("type")))


def regex_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four rules evaluated on every row."""
    return profiles.regex_verdicts(source_records(spark, tables_dir))


def date_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with day-first date-times in its publication date rewritten year-first."""
    return source_records(spark, tables_dir).withColumn("publicationDate", rules.date_rewrite(F.col("publicationDate")))


def count_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rows of the source table."""
    return source_records(spark, tables_dir).agg(F.count(F.lit(1)).alias("total"))


def count_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule (date, type): rows passed, non-NULL rows failed, NULL rows."""
    return profiles.count_outcomes(source_records(spark, tables_dir))


def count_remainder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the date rule does not keep, those the repair recovers, and the remainder."""
    return profiles.count_remainder(source_records(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs and empty strings per column, with the row count."""
    return profiles.null_profile(source_records(spark, tables_dir))


def duplicate_source_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows stored two or more times, with their copies."""
    return profiles.duplicate_rows(source_records(spark, tables_dir))


def date_shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per digit shape of the publication date: rows and their date gate and repair verdicts."""
    return profiles.date_shape_profile(source_records(spark, tables_dir))


def type_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct type: rows, type gate verdict, whether recovery readmits it."""
    return profiles.type_value_profile(source_records(spark, tables_dir))


def date_pass_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period year: rows, direct and repaired date passes, NULL dates, pass share."""
    return profiles.date_pass_by_period(source_records(spark, tables_dir))


def approx_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-NULL values per column, estimated from stored sketches.

    A further load would only add its own sketches to the folder.
    """
    sketches = new_workspace(spark, "approx_distinct_values")
    column_sketches(source_records(spark, tables_dir)).write.parquet(f"{sketches}/load=1")
    return distinct_estimates(spark.read.parquet(sketches))


def reporter_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporter codes spelled two or more ways, with the sorted spellings."""
    return reporters.name_conflicts(source_records(spark, tables_dir))


def topk_reporters_by_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten reporters with the most date-rejected rows."""
    return reporters.top_rejecting_reporters(source_records(spark, tables_dir))


def approx_heavy_reporters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporters holding at least five percent of the rows, with their counts."""
    return reporters.heavy_reporters(source_records(spark, tables_dir))


def classified_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source row with its fate in the chain, computed in one projection."""
    return classify_chain(source_records(spark, tables_dir))


def master_of_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the chain delivers to master from the source table, dates as stored."""
    return classified_source(spark, tables_dir).filter(F.col("final_zone") == "master").select(*RECORD_COLUMNS)


def reporter_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reporter: rows and where they end after the whole chain."""
    return reporters.chain_fate(classified_source(spark, tables_dir))


def period_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Availability matrix of master: data sets, classifications, last publication day."""
    return reporters.availability(master_of_source(spark, tables_dir))


def late_publications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master rows published five or more years after their period."""
    return reporters.late_publications(master_of_source(spark, tables_dir))


def reporter_period_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual periods missing from master between a reporter's first and last year."""
    return reporters.annual_gaps(master_of_source(spark, tables_dir))


def approx_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of detail-record counts in master."""
    return reporters.quantiles(master_of_source(spark, tables_dir), "TotalRecords")


def csv_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the date-rejected rows as a text quarantine and read it back."""
    path = f"{new_workspace(spark, 'csv_write')}/date_quarantine"
    sinks.write_text_quarantine(spark, _date_rejected(source_records(spark, tables_dir)), path)
    return sinks.read_text_quarantine(spark, path)


def avro_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the raw zone in Avro from the date-accepted rows and read it back."""
    path = f"{new_workspace(spark, 'avro_write')}/raw"
    sinks.create_dataset(spark, _date_accepted(source_records(spark, tables_dir)), path, "avro")
    return sinks.read_dataset(spark, path, "avro")


def _repaired_rows(records: DataFrame) -> DataFrame:
    rewritten = _date_rejected(records).withColumn("publicationDate", rules.date_rewrite(F.col("publicationDate")))
    return rewritten.filter(rules.date_ok(F.col("publicationDate")))


def avro_append(spark: SparkSession, tables_dir: str, run_id: str = "run-1") -> DataFrame:
    """Create raw from date-accepted rows, append the repaired rows once, read it back."""
    records = source_records(spark, tables_dir)
    path = f"{new_workspace(spark, 'avro_append')}/raw"
    sinks.create_dataset(spark, _date_accepted(records), f"{path}/base", "avro")
    sinks.append_dataset(spark, _repaired_rows(records), path, "avro", run_id)
    return sinks.read_dataset(spark, path, "avro")


def parquet_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create master in Parquet from rows passing both the date and type rules."""
    path = f"{new_workspace(spark, 'parquet_write')}/master"
    sinks.create_dataset(spark, _type_accepted(_date_accepted(source_records(spark, tables_dir))), path, "parquet")
    return sinks.read_dataset(spark, path, "parquet")


def parquet_append(spark: SparkSession, tables_dir: str, run_id: str = "run-1") -> DataFrame:
    """Create master, append the date-accepted, type-recovered rows once, read it back."""
    records = source_records(spark, tables_dir)
    accepted = _date_accepted(records)
    path = f"{new_workspace(spark, 'parquet_append')}/master"
    sinks.create_dataset(spark, _type_accepted(accepted), f"{path}/base", "parquet")
    recovered = _type_rejected(accepted).filter(rules.type_recover(F.col("type")))
    sinks.append_dataset(spark, recovered, path, "parquet", run_id)
    return sinks.read_dataset(spark, path, "parquet")


def count_append_delta(spark: SparkSession, tables_dir: str, run_id: str = "run-1") -> DataFrame:
    """Stored raw rows before and after appending the repaired rows, each read afresh."""
    records = source_records(spark, tables_dir)
    path = f"{new_workspace(spark, 'count_append_delta')}/raw"
    sinks.create_dataset(spark, _date_accepted(records), f"{path}/base", "avro")
    before = sinks.read_dataset(spark, path, "avro").count()
    appended = sinks.append_dataset(spark, _repaired_rows(records), path, "avro", run_id)
    after = sinks.read_dataset(spark, path, "avro").count()
    return spark.createDataFrame([(before, appended, after)], "before bigint, appended bigint, after bigint")
