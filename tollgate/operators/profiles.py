"""Profiles of the source table: counts by rule outcome, value shape and column.

All of them are single-pass aggregations whose partial aggregates are combined
map-side before the shuffle, so a hot value or reporter only grows one row of the
partial result per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.functions import rules
from tollgate.schema import RECORD_COLUMNS, RECORD_SCHEMA


def count_outcomes(records: DataFrame) -> DataFrame:
    """Per rule (date, type): rows it keeps, non-NULL rows it does not, NULL rows."""
    pd, ty = F.col("publicationDate"), F.col("type")
    agg = records.agg(
        F.count_if(rules.date_ok(pd)).alias("d_pass"),
        F.count_if(pd.isNotNull() & ~rules.date_ok(pd)).alias("d_fail"),
        F.count_if(pd.isNull()).alias("d_null"),
        F.count_if(~rules.type_bad(ty)).alias("t_pass"),
        F.count_if(rules.type_bad(ty)).alias("t_fail"),
        F.count_if(ty.isNull()).alias("t_null"),
    )
    return agg.select(
        F.inline(
            F.array(
                F.struct(F.lit("date").alias("rule"), F.col("d_pass").alias("passed"), F.col("d_fail").alias("failed"), F.col("d_null").alias("nulls")),
                F.struct(F.lit("type").alias("rule"), F.col("t_pass").alias("passed"), F.col("t_fail").alias("failed"), F.col("t_null").alias("nulls")),
            )
        )
    )


def count_remainder(records: DataFrame) -> DataFrame:
    """Rows the date rule does not keep, those the repair would recover, and the rest.

    The remainder is input minus repaired, so NULL dates fall into it.
    """
    pd = F.col("publicationDate")
    candidates = records.filter(~F.coalesce(rules.date_ok(pd), F.lit(False)))
    return candidates.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(rules.date_ok(rules.date_rewrite(pd))).alias("repaired"),
    ).withColumn("remainder", F.col("input_rows") - F.col("repaired"))


def null_profile(records: DataFrame) -> DataFrame:
    """NULLs and empty strings per column, with the table's row count, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in RECORD_SCHEMA.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"{f.name}__n"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.col(f.name) == "").alias(f"{f.name}__e"))
    agg = records.agg(*aggs)
    structs = []
    for f in RECORD_SCHEMA.fields:
        empties = F.col(f"{f.name}__e") if isinstance(f.dataType, T.StringType) else F.lit(None).cast("bigint")
        structs.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"{f.name}__n").alias("nulls"),
                empties.alias("empties"),
                F.col("_rows").alias("rows"),
            )
        )
    return agg.select(F.inline(F.array(*structs)))


def date_shape_profile(records: DataFrame) -> DataFrame:
    """Per digit shape of the publication date: rows and their date gate and repair verdicts."""
    pd = F.col("publicationDate")
    ok = rules.date_ok(pd)
    rejected = pd.isNotNull() & ~ok
    return (
        records.select(rules.digit_shape(pd).alias("shape"), ok.alias("_ok"), rejected.alias("_rej"), pd.isNull().alias("_null"),
                       (rejected & rules.date_ok(rules.date_rewrite(pd))).alias("_rep"))
        .groupBy("shape")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_ok")).alias("accepted"),
            F.count_if(F.col("_rej")).alias("rejected"),
            F.count_if(F.col("_null")).alias("unknown"),
            F.count_if(F.col("_rep")).alias("repaired"),
        )
    )


def type_value_profile(records: DataFrame) -> DataFrame:
    """Per distinct type value: rows, type gate verdict and whether recovery readmits it."""
    ty = F.col("type")
    counted = records.groupBy("type").agg(F.count(F.lit(1)).alias("rows"))
    gate = F.when(ty.isNull(), "unknown").when(rules.type_bad(ty), "rejected").otherwise("accepted")
    return counted.select(
        "type",
        "rows",
        gate.alias("gate"),
        F.when(gate == "rejected", rules.type_recover(ty)).alias("recoverable"),
    )


def duplicate_rows(records: DataFrame, columns: list[str] = RECORD_COLUMNS) -> DataFrame:
    """Distinct rows occurring two or more times, with their number of copies.

    NULL equals NULL in the grouping, and strings compare exactly.
    """
    return records.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def row_copies(records: DataFrame, columns: list[str] = RECORD_COLUMNS) -> DataFrame:
    """Every distinct row with its number of copies."""
    return records.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def regex_verdicts(records: DataFrame) -> DataFrame:
    """The four rules on every row, NULL where the tested column is NULL."""
    pd, ty = F.col("publicationDate"), F.col("type")
    return records.select(
        "type",
        "publicationDate",
        rules.date_ok(pd).alias("date_ok"),
        rules.date_dmy(pd).alias("date_dmy"),
        rules.type_bad(ty).alias("type_bad"),
        rules.type_recover(ty).alias("type_recover"),
    )


def date_pass_by_period(records: DataFrame) -> DataFrame:
    """Per period year: rows, direct date passes, passes after repair, NULL dates, pass share."""
    pd = F.col("publicationDate")
    ok = rules.date_ok(pd)
    return (
        records.select(
            rules.period_year(F.col("ps")).alias("year"),
            ok.alias("_ok"),
            (pd.isNotNull() & ~ok & rules.date_ok(rules.date_rewrite(pd))).alias("_rep"),
            pd.isNull().alias("_null"),
        )
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_ok")).alias("direct"),
            F.count_if(F.col("_rep")).alias("repaired"),
            F.count_if(F.col("_null")).alias("null_dates"),
        )
        .withColumn("pass_share", (F.col("direct") + F.col("repaired")) / F.col("rows"))
    )
