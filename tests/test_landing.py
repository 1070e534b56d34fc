"""Landing line codec: parsing against a plain-Python reference, and the export round trip."""

import pathlib
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import normalized, tables_dir
from tests.linecheck import SKIP, parse
from tollgate.functions.linecodec import encode_line, plain_double
from tollgate.plans import flow_queries as fq
from tollgate.plans import source_queries as sq
from tollgate.schema import LANDING_LINE_SCHEMA, RECORD_COLUMNS, RECORD_SCHEMA
from tollgate.sources import textfiles
from tollgate.sources.landing import parse_landing
from tollgate.sources.textfiles import parse_lines, read_delimited, write_delimited


def _expected(lines):
    out = []
    for line_id, line in lines:
        p = parse(line)
        if p is SKIP:
            continue
        malformed, values, raw = p
        out.append((line_id, malformed, *values, raw))
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_landing_parse_matches_reference(spark, sf):
    table = pq.read_table(f"{tables_dir(sf)}/landing_lines.parquet", columns=["line_id", "line"]).to_pylist()
    want = normalized(_expected((r["line_id"], r["line"]) for r in table))
    got = normalized(fq.landing_parse(spark, tables_dir(sf)).collect())
    assert got == want


# Invented lines covering each edge of the format.
ODD_LINES = [
    (1, "﻿GOODS,A,HS,1,Mexico,2015,100,1.0,2016-03-04T00:00:00,1\r"),
    (2, 'GOODS,A,HS,2,"Korea, Rep.",2015,,,04-03-2016T00:00:00,1'),
    (3, 'GOODS,A,HS,3,"say ""hi""",2015,1,0.0,"",1'),
    (4, "GOODS,A,HS,N/A,Peru,2015,1,1.0,x,1"),
    (5, "GOODS,A,HS,5,Peru,2015,1.5e3,1.0,x,1"),
    (6, "GOODS,A,HS,6,Peru,2015"),
    (7, "GOODS,A,HS,7,Peru,2015,1,1.0,x,1,EXTRA"),
    (8, '"GOODS,A,HS,8,Peru,2015,1,1.0,x,1'),
    (9, "GOODS;A;HS;9;Peru;2015;1;1.0;x;1"),
    (10, "\r"),
    (11, ""),
    (12, " GOODS ,a,hs,12, Peru ,2015,2147483647,1.0, 2016-03-04T00:00:00 ,1"),
    (13, "GOODS,A,HS,13,Peru,2015,2147483648,1.0,x,1"),
    (14, "GOODS,A,HS,-14,Peru,+2015,0,.5,x,0"),
    (15, 'GOODS,A,HS,15,"unclosed ""quote,2015,1,1.0,x,1'),
    (16, ",,,,,,,,,"),
]


def test_edge_lines(spark):
    df = spark.createDataFrame(ODD_LINES, "line_id bigint, line string")
    got = normalized(parse_landing(df).collect())
    assert got == normalized(_expected(ODD_LINES))
    by_id = {r[0]: r for r in got}
    assert 10 not in by_id and 11 not in by_id
    assert by_id[3][6] == 'say "hi"' and by_id[3][10] == ""
    assert by_id[2][8] is None and by_id[2][9] is None
    assert sorted(i for i, r in by_id.items() if r[1]) == [4, 5, 6, 7, 8, 9, 13, 15]


def test_number_fields_hold_numbers_alone(spark):
    # Invented field texts; the last two are numbers.
    fields = ["~", " 7", '"1,2"', '""', "7~", "7", '"7"']
    lines = [(i, f"GOODS,A,HS,{field},Peru,2015,1,{field},x,1") for i, field in enumerate(fields)]
    got = normalized(parse_landing(spark.createDataFrame(lines, "line_id bigint, line string")).collect())
    assert got == normalized(_expected(lines)) and [r[1] for r in got] == [True] * 5 + [False] * 2


def test_export_round_trip(spark):
    """Encoding the source and parsing it back gives the same multiset."""
    source = sq.source_records(spark, tables_dir("odd"))
    lines = source.select(F.monotonically_increasing_id().alias("line_id"), encode_line().alias("line"))
    back = parse_landing(lines)
    assert back.filter("malformed").count() == 0
    assert normalized(back.select(*RECORD_COLUMNS).collect()) == normalized(source.collect())


@pytest.mark.parametrize("sep,n_files", [(",", 1), ("|", 4)])
def test_delimited_write_read(spark, workdir, sep, n_files):
    source = sq.source_records(spark, tables_dir("odd"))
    path = f"{workdir}/landing"
    write_delimited(source, path, sep=sep, n_files=n_files)
    import os

    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == n_files
    assert all(os.path.getsize(os.path.join(path, f)) > 0 for f in parts)
    assert normalized(read_delimited(spark, path, sep=sep).collect()) == normalized(source.collect())
    with pytest.raises(Exception):
        write_delimited(source, path, sep=sep)


def test_long_writes_leave_many_files(spark, workdir, monkeypatch):
    monkeypatch.setattr(textfiles, "ROWS_PER_FILE", 10)
    rows = [("GOODS", "A", "HS", i, "Peru\nLima", 2015, i, 1.0, None, 1) for i in range(35)]
    write_delimited(spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1), f"{workdir}/landing")
    back = read_delimited(spark, f"{workdir}/landing")
    assert len(back.inputFiles()) == 4 and normalized(back.collect()) == normalized(rows)


def test_job_extract_lines_parse_back(spark):
    lines = fq.job_extract(spark, tables_dir("odd")).withColumn("line_id", F.lit(0).cast("bigint"))
    back = parse_lines(lines.select("line_id", "line"))
    assert back.filter("malformed").count() == 0
    source = sq.source_records(spark, tables_dir("odd"))
    assert normalized(back.select(*RECORD_COLUMNS).collect()) == normalized(source.collect())


def test_landing_schema_declared():
    assert [f.name for f in LANDING_LINE_SCHEMA.fields] == ["line_id", "path", "line_no", "line"]


def test_text_quarantine_sink_refuses_data_but_fills_empty_folder(spark, workdir):
    import os

    from tollgate.plans import sinks

    rows = sq.source_records(spark, tables_dir("odd")).limit(50)
    empty = f"{workdir}/empty"
    os.makedirs(empty)
    sinks.write_text_quarantine(spark, rows, empty)
    first = normalized(sinks.read_text_quarantine(spark, empty).collect())
    assert len(first) == 50
    with pytest.raises(sinks.TargetNotEmptyError):
        sinks.write_text_quarantine(spark, rows, empty)
    assert normalized(sinks.read_text_quarantine(spark, empty).collect()) == first


def test_dataset_create_fails_on_existing_path(spark, workdir):
    from tollgate.plans import sinks

    rows = sq.source_records(spark, tables_dir("odd")).limit(10)
    for fmt in ("avro", "parquet"):
        path = f"{workdir}/{fmt}"
        sinks.create_dataset(spark, rows, path, fmt)
        with pytest.raises(Exception):
            sinks.create_dataset(spark, rows, path, fmt)
        assert sinks.read_dataset(spark, path, fmt).count() == 10
        empty_path = f"{workdir}/{fmt}_empty"
        sinks.create_dataset(spark, rows.limit(0), empty_path, fmt)
        back = sinks.read_dataset(spark, empty_path, fmt)
        assert back.count() == 0 and back.columns == rows.columns


ODD_DOUBLES = [0.0, -0.0, 1.0, 12345678.0, -1.2345678e7, 0.0001, -0.00012345, 1e-3, 1.5e300, -2.5e-300, 9007199254740993.0, 5e-324, 1.7976931348623157e308, 123.456, 1e7, None]


def test_doubles_are_written_without_an_exponent(spark):
    df = spark.createDataFrame([(x,) for x in ODD_DOUBLES], "x double")
    for value, text in df.select("x", plain_double(F.col("x"))).collect():
        assert text is None if value is None else re.fullmatch(r"-?[0-9]+\.[0-9]+", text) and float(text) == value and (len(text) < 20 or "e" in repr(value))


def test_the_jvm_compiles_the_code_that_writes_lines(spark, capsys):
    source = sq.source_records(spark, tables_dir("odd"))
    for rows in (source.select(encode_line()), source.select(*(plain_double(F.col(c)) if c == "isOriginal" else c for c in RECORD_COLUMNS))):
        rows.explain("codegen")
        # The JVM only interprets methods of more than 8,000 bytes.
        assert all(int(size) <= 8000 for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))


def test_every_value_of_the_source_reaches_master(spark, workdir):
    texts = ["two\nlines", "a\r\nb", "\r", '"', 'say "hi", twice', "", " padded ", ",", "\\", "\\N", "x" * 5000, None, "é\U0001f600", "﻿mark", "tab\t", '""', "last\n"]
    rows = [("GOODS", t, "HS", i, t, 2015, 1, ODD_DOUBLES[i % len(ODD_DOUBLES)], "2016-03-04T00:00:00", None) for i, t in enumerate(texts * 2)]
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(f"{workdir}/trade_records.parquet")
    assert normalized(fq.source_to_master(spark, workdir).collect()) == normalized(rows)
    lines = fq.job_extract(spark, workdir)
    parsed = parse_lines(lines.select(F.lit(0).cast("bigint").alias("line_id"), "line"))
    assert parsed.filter("malformed").count() == 0 and normalized(parsed.select(*RECORD_COLUMNS).collect()) == normalized(rows)
    # The lines are those that the files hold, byte for byte.
    path = f"{workdir}/again"
    write_delimited(sq.source_records(spark, workdir), path, n_files=1)
    stored = b"".join(f.read_bytes() for f in pathlib.Path(path).glob("part-*"))
    assert sorted(stored) == sorted("".join(r.line + "\n" for r in lines.collect()).encode())
