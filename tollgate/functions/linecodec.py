"""Encode records as delimited text lines and parse landed lines back, in Spark.

The export format is headerless delimited text in schema order:

* an empty field is NULL;
* a string that is empty or holds the separator, a double quote, CR or LF is
  enclosed in double quotes with inner quotes doubled; other strings are
  written as they are, spaces and Unicode included;
* integers are plain decimals, and doubles the shortest ones that read back unchanged, with a
  digit after the point and without an exponent.

Parsing is a pair of JVM-side regexes: one validates the whole line, one splits it
into fields.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.schema import RECORD_SCHEMA

BOM = "﻿"

_INT_TEXT = "[+-]?[0-9]+"
_DECIMAL_TEXT = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_NUMBER_TEXTS = {"int": _INT_TEXT, "bigint": _INT_TEXT, "double": _DECIMAL_TEXT}


def _field_pattern(sep: str) -> str:
    """One field: quoted (doubled quotes inside), unquoted, or empty."""
    s = re.escape(sep)
    quoted = '"[^"]*+(?:""[^"]*+)*+"'
    unquoted = f'[^{s}"][^{s}]*+'
    return f"{quoted}|{unquoted}|"


def line_pattern(sep: str = ",", n_fields: int = len(RECORD_SCHEMA.fields)) -> str:
    """Regex that a well-formed line of ``n_fields`` fields matches whole."""
    f = _field_pattern(sep)
    return rf"\A(?:{f})(?:{re.escape(sep)}(?:{f})){{{n_fields - 1}}}\z"


def strip_line(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    no_bom = F.when(line.startswith(BOM), F.substr(line, F.lit(2))).otherwise(line)
    return F.when(no_bom.endswith("\r"), F.left(no_bom, F.length(no_bom) - 1)).otherwise(no_bom)


def split_fields(line: Column, sep: str = ",") -> Column:
    """Array of the raw field texts of a well-formed line (quotes still on)."""
    s = re.escape(sep)
    return F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(f"{s}({_field_pattern(sep)})"), 1)


def unquote(tok: Column) -> Column:
    """Field text to value: unquoted empty is NULL, quoted text loses its quotes."""
    inner = F.replace(F.substr(tok, F.lit(2), F.length(tok) - 2), F.lit('""'), F.lit('"'))
    return F.when(tok == "", F.lit(None).cast("string")).when(tok.startswith('"'), inner).otherwise(tok)


def _number_texts_ok(texts: list[Column], types: list[str]) -> Column:
    """True where every text is NULL or written as a number of its type; one search serves them all."""
    joined = F.concat_ws(",", *[F.coalesce(text, F.lit("~")) for text in texts])
    return joined.rlike(r"\A" + ",".join(f"(?:~|{_NUMBER_TEXTS[name]})" for name in types) + r"\z")


def parse_into(
    df: DataFrame, raw_col: str, sep: str = ",", schema: T.StructType = RECORD_SCHEMA
) -> DataFrame:
    """Add ``malformed`` and the typed ``schema`` columns parsed from ``raw_col``.

    A line is well-formed when it has exactly as many fields as the schema, every
    quote closes, each integer field is empty or a signed decimal within range and
    each double field is empty or a plain decimal.  The typed columns of a
    malformed line are all NULL.  Lines without a quote, which are most, are split at the
    separator alone.  The split and the numbers are computed once per line and reused.
    """
    fields = list(schema.fields)
    n, raw, quoted = len(fields), F.col(raw_col), F.col("_quoted")
    keep = [c for c in df.columns if c not in {f.name for f in fields}]
    staged = df.withColumn("_quoted", raw.contains('"')).withColumn(
        "_vals", F.when(quoted, F.transform(split_fields(raw, sep), unquote)).otherwise(F.split(raw, re.escape(sep), -1))
    )
    # Without quotes an empty text is an empty field, so NULL; with quotes ``unquote`` has told them apart.
    vals = [F.get(F.col("_vals"), i) for i in range(n)]
    texts = [F.when(quoted | (v != ""), v).alias(f"_text{i}") for i, v in enumerate(vals)]
    staged = staged.select(*keep, "_quoted", F.size("_vals").alias("_size"), *texts)
    numbers = {i: f.dataType for i, f in enumerate(fields) if f.dataType.simpleString() in _NUMBER_TEXTS}
    staged = staged.select("*", *[F.col(f"_text{i}").try_cast(kind).alias(f"_number{i}") for i, kind in numbers.items()])
    well_formed = (F.col("_size") == n) & F.when(quoted, raw.rlike(line_pattern(sep, n))).otherwise(True)
    well_formed &= _number_texts_ok([F.col(f"_text{i}") for i in numbers], [kind.simpleString() for kind in numbers.values()])
    for i in numbers:  # a text that gives no number is out of range
        well_formed &= F.col(f"_text{i}").isNull() == F.col(f"_number{i}").isNull()
    staged = staged.withColumn("malformed", ~F.coalesce(well_formed, F.lit(False)))
    typed = [
        F.when(~F.col("malformed"), F.col(f"_number{i}") if i in numbers else F.col(f"_text{i}").try_cast(f.dataType)).alias(f.name)
        for i, f in enumerate(fields)
    ]
    return staged.select(*keep, "malformed", *typed)


def _quote_string(v: Column, sep: str) -> Column:
    # One short pattern instead of a test for each character keeps the generated code small.
    needs_quotes = v.rlike(rf'\A\z|["\r\n]|{re.escape(sep)}')
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(v)


def _without_exponent(text: Column) -> Column:
    """The plain decimal of a number such as ``-1.5E-7``."""
    power = F.split_part(text, F.lit("E"), F.lit(2)).try_cast("int")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.regexp_replace(text, "E.*|[-.]", ""), "(?<=.)0+$", "")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(digits, F.greatest(power + 1, F.length(digits)), "0")
    large = F.concat(F.left(whole, power + 1), F.lit("."), F.coalesce(F.nullif(F.substr(whole, power + 2), F.lit("")), F.lit("0")))
    return F.concat(sign, F.when(power < 0, small).otherwise(large))


def plain_double(c: Column) -> Column:
    """A double as the shortest decimal that reads back to it, without an exponent.

    Few doubles have one, so the others are taken as they are.
    """
    text = c.cast("string")
    # Applied within an array, the long expression stays out of the code generated for each row, which the JVM would
    # otherwise find too long to compile.
    plain = F.get(F.transform(F.array(text), _without_exponent), 0)
    return F.when(text.contains("E"), plain).otherwise(text)


def encode_field(c: Column, data_type: T.DataType, sep: str = ",") -> Column:
    """Text of one field as the export writes it; NULL becomes the empty field."""
    if isinstance(data_type, T.StringType):
        text = _quote_string(c, sep)
    elif isinstance(data_type, T.DoubleType):
        text = plain_double(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def encode_line(sep: str = ",", schema: T.StructType = RECORD_SCHEMA) -> Column:
    """One delimited line from the record columns of the current row."""
    return F.concat_ws(sep, *[encode_field(F.col(f.name), f.dataType, sep) for f in schema.fields])
