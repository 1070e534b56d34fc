"""The record schema shared by every zone, and the raw input schemas."""

from pyspark.sql import types as T

# The ten columns of a trade-availability record, in the positional order of the
# landed text files.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType(), True),
        T.StructField("freq", T.StringType(), True),
        T.StructField("px", T.StringType(), True),
        T.StructField("r", T.IntegerType(), True),
        T.StructField("rDesc", T.StringType(), True),
        T.StructField("ps", T.IntegerType(), True),
        T.StructField("TotalRecords", T.IntegerType(), True),
        T.StructField("isOriginal", T.DoubleType(), True),
        T.StructField("publicationDate", T.StringType(), True),
        T.StructField("isPartnerDetail", T.IntegerType(), True),
    ]
)

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]
STRING_COLUMNS = [f.name for f in RECORD_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
INT_COLUMNS = [f.name for f in RECORD_SCHEMA.fields if isinstance(f.dataType, T.IntegerType)]

DATE_COLUMN = "publicationDate"
TYPE_COLUMN = "type"

# Landed text, one row per physical line of one file.
LANDING_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# Metrics topics in the broker's record layout.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"

# Zone rows: the record plus the identifier of the landed line it came from
# (NULL when the landing files carry no line identifiers).
ZONE_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("line_id", T.LongType(), True)])

# Malformed landed lines keep their original text.
MALFORMED_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType(), True), T.StructField("raw", T.StringType(), True)]
)

# One row per finished job of a run: the mark of completion and its counts.
JOB_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("job", T.StringType(), False),
        T.StructField("total", T.LongType(), False),
        T.StructField("accepted", T.LongType(), False),
        T.StructField("rejected", T.LongType(), False),
        T.StructField("unknown", T.LongType(), False),
        T.StructField("malformed", T.LongType(), False),
    ]
)
