"""A plain-Python statement of the landing line format, for the tests to compare with."""

import re

_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)")
KINDS = ["s", "s", "s", "i", "s", "i", "i", "d", "s", "i"]
SKIP = "skip"


def split(line: str, sep: str = ","):
    """Fields of a line (None for an unquoted empty field), or None if a quote is unclosed
    or a closing quote is not followed by the separator."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    return None
                if k + 1 < n and line[k + 1] == '"':
                    buf.append(line[j:k] + '"')
                    j = k + 2
                    continue
                buf.append(line[j:k])
                j = k + 1
                break
            fields.append("".join(buf))
            if j == n:
                return fields
            if line[j] != sep:
                return None
            i = j + 1
        else:
            k = line.find(sep, i)
            if k < 0:
                fields.append(line[i:] or None)
                return fields
            fields.append(line[i:k] or None)
            i = k + 1


def parse(line: str, sep: str = ","):
    """``SKIP``, or ``(malformed, values, raw)`` for one landed line."""
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return SKIP
    fields = split(line, sep)
    bad = (False, [None] * 10, line)
    if fields is None or len(fields) != 10:
        return (True,) + bad[1:]
    out = []
    for kind, v in zip(KINDS, fields):
        if kind == "s" or v is None:
            out.append(v)
        elif kind == "i":
            if not _INT.fullmatch(v) or not (-(2**31) <= int(v) <= 2**31 - 1):
                return (True,) + bad[1:]
            out.append(int(v))
        else:
            if not _DEC.fullmatch(v):
                return (True,) + bad[1:]
            out.append(float(v))
    return (False, out, line)
