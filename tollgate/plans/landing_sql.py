"""DuckDB SQL stating the results of the landed-file jobs, over a ``landing_lines`` view.

The landing format is unambiguous (inside a quoted field quotes come in pairs,
and a closing quote is followed by the separator or the end), so RE2's
full-match and leftmost-first extraction give the same fields as the library's
possessive Java patterns.
"""

_FIELD = '"[^"]*(?:""[^"]*)*"|[^,"][^,]*|'
_COLS = ["type", "freq", "px", "r", "rDesc", "ps", "TotalRecords", "isOriginal", "publicationDate", "isPartnerDetail"]
_KINDS = ["s", "s", "s", "i", "s", "i", "i", "d", "s", "i"]
_DATE_OK = "'([0-9]{4})-([0-9]{2})-([0-9]{2})T([0]{2}):([0]{2}):([0]{2})'"
_DATE_DMY = "'([0-9]{2})-([0-9]{2})-([0-9]{4})T([0-9]{2}):([0-9]{2}):([0-9]{2})'"
_TYPE_BAD = "'[-0-9_a-z]'"
_TYPE_RECOVER = "'([A-Za-z]*)-([0-9]{2,4})'"


def _value(i: int) -> str:
    tok = f"toks[{i + 1}]"
    return (
        f"CASE WHEN {tok} = '' THEN NULL WHEN starts_with({tok}, '\"') "
        f"THEN replace(substr({tok}, 2, length({tok}) - 2), '\"\"', '\"') ELSE {tok} END"
    )


def _check(kind: str, i: int) -> str:
    v = f"v{i}"
    if kind == "i":
        return f"({v} IS NULL OR (regexp_full_match({v}, '[+-]?[0-9]+') AND TRY_CAST({v} AS HUGEINT) BETWEEN -2147483648 AND 2147483647))"
    if kind == "l":
        return _check("i", i).replace("-2147483648 AND 2147483647", "-9223372036854775808 AND 9223372036854775807")
    if kind == "d":
        return f"({v} IS NULL OR regexp_full_match({v}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))"
    return "TRUE"


def _typed(kind: str, i: int, name: str) -> str:
    target = {"i": "INTEGER", "d": "DOUBLE", "s": "VARCHAR"}[kind]
    return f"CASE WHEN NOT malformed THEN CAST(v{i} AS {target}) END AS \"{name}\""


_STRIPPED = """
SELECT line_id, path, line,
       CASE WHEN ends_with(l1, chr(13)) THEN substr(l1, 1, length(l1) - 1) ELSE l1 END AS raw
FROM (
  SELECT line_id, path, line,
         CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS l1
  FROM landing_lines
)
"""

_SPLIT = f"""
SELECT line_id, path, raw,
       regexp_full_match(raw, '(?:{_FIELD})(?:,(?:{_FIELD})){{9}}') AS shape_ok,
       regexp_extract_all(',' || raw, ',({_FIELD})', 1) AS toks
FROM ({_STRIPPED}) WHERE raw <> ''
"""

_VALUES = (
    "SELECT line_id, path, raw, shape_ok, len(toks) AS n, "
    + ", ".join(f"{_value(i)} AS v{i}" for i in range(10))
    + f" FROM ({_SPLIT})"
)

_CHECKED = (
    "SELECT *, NOT coalesce(shape_ok AND n = 10 AND "
    + " AND ".join(_check(k, i) for i, k in enumerate(_KINDS))
    + f", FALSE) AS malformed FROM ({_VALUES})"
)

# One row per non-empty landed line, parsed.
LANDING_PARSE_SQL = (
    "SELECT line_id, malformed, "
    + ", ".join(_typed(k, i, c) for i, (k, c) in enumerate(zip(_KINDS, _COLS)))
    + f", raw FROM ({_CHECKED})"
)

_PARSED_WITH_PATH = (
    "SELECT line_id, path, malformed, "
    + ", ".join(_typed(k, i, c) for i, (k, c) in enumerate(zip(_KINDS, _COLS)))
    + f", raw FROM ({_CHECKED})"
)

_REWRITE = f"regexp_replace(publicationDate, {_DATE_DMY}, '\\3-\\2-\\1T\\4:\\5:\\6', 'g')"

# Every parsed line with its fate in the chain.
CLASSIFIED_SQL = f"""
WITH g AS (
  SELECT *,
         CASE WHEN malformed THEN 'malformed' WHEN publicationDate IS NULL THEN 'unknown'
              WHEN regexp_matches(publicationDate, {_DATE_OK}) THEN 'accepted' ELSE 'rejected' END AS date_gate,
         {_REWRITE} AS rewritten
  FROM ({_PARSED_WITH_PATH})
), rp AS (
  SELECT *,
         CASE WHEN date_gate = 'rejected' THEN
           CASE WHEN regexp_matches(rewritten, {_DATE_OK}) THEN 'repaired' ELSE 'dead' END END AS date_repair,
         CASE WHEN date_gate = 'rejected' THEN rewritten ELSE publicationDate END AS stored_date
  FROM g
), tg AS (
  SELECT *,
         CASE WHEN date_gate = 'accepted' OR date_repair = 'repaired' THEN
           CASE WHEN type IS NULL THEN 'unknown' WHEN regexp_matches(type, {_TYPE_BAD}) THEN 'rejected' ELSE 'accepted' END
         END AS type_gate
  FROM rp
), tr AS (
  SELECT *,
         CASE WHEN type_gate = 'rejected' THEN
           CASE WHEN regexp_matches(type, {_TYPE_RECOVER}) THEN 'recovered' ELSE 'unrecovered' END END AS type_recovery
  FROM tg
)
SELECT line_id, path, type, freq, px, r, rDesc, ps, TotalRecords, isOriginal, publicationDate AS parsed_date,
       stored_date AS publicationDate, isPartnerDetail, date_gate, date_repair, type_gate, type_recovery,
       CASE WHEN date_gate = 'malformed' THEN 'malformed'
            WHEN date_gate = 'unknown' THEN 'date_unknown'
            WHEN date_repair = 'dead' THEN 'date_dead_letter'
            WHEN type_gate = 'unknown' THEN 'type_unknown'
            WHEN type_gate = 'accepted' OR type_recovery = 'recovered' THEN 'master'
            ELSE 'type_dead_letter' END AS final_zone
FROM tr
"""

_ZONE_COLS = "line_id, type, freq, px, r, rDesc, ps, TotalRecords, isOriginal, publicationDate, isPartnerDetail"

JOB_DATE_GATE_SQL = f"SELECT line_id, date_gate AS outcome FROM ({CLASSIFIED_SQL})"

JOB_DATE_REPAIR_SQL = f"SELECT line_id, date_repair AS outcome, publicationDate FROM ({CLASSIFIED_SQL}) WHERE date_repair IS NOT NULL"

JOB_TYPE_GATE_SQL = f"SELECT line_id, type_gate AS outcome FROM ({CLASSIFIED_SQL}) WHERE type_gate IS NOT NULL"

JOB_TYPE_RECOVERY_SQL = f"SELECT line_id, type_recovery AS outcome FROM ({CLASSIFIED_SQL}) WHERE type_recovery IS NOT NULL"

JOB_CHAIN_SQL = f"SELECT {_ZONE_COLS} FROM ({CLASSIFIED_SQL}) WHERE final_zone = 'master'"

JOB_NEXT_LOAD_SQL = f"""
SELECT m.line_id, regexp_replace(l.path, '/[^/]*$', '') AS load, m.* EXCLUDE (line_id) FROM ({JOB_CHAIN_SQL}) m JOIN landing_lines l USING (line_id)
"""

_OLD_LOAD = "regexp_replace(path, '/[^/]*$', '') = '/landing_zone/trade_export'"
_WIDE_SQL = CLASSIFIED_SQL.replace(_check("i", 6), _check("l", 6)).replace("CAST(v6 AS INTEGER)", "CAST(v6 AS BIGINT)")

# Master where all loads but one have a 64-bit TotalRecords, and the place of each line.
JOB_SCHEMA_CHANGE_SQL = f"""
SELECT {_ZONE_COLS}, NULL AS path, NULL AS line_no FROM ({CLASSIFIED_SQL}) WHERE final_zone = 'master' AND {_OLD_LOAD}
UNION ALL
SELECT m.*, l.path, l.line_no FROM (SELECT {_ZONE_COLS} FROM ({_WIDE_SQL}) WHERE final_zone = 'master' AND NOT {_OLD_LOAD}) m JOIN landing_lines l USING (line_id)
"""

JOB_VERIFY_MASTER_SQL = f"""
SELECT line_id, type, (SELECT count(*) FROM ({JOB_CHAIN_SQL})) AS master_rows
FROM ({JOB_CHAIN_SQL}) WHERE regexp_matches(type, {_TYPE_RECOVER})
"""

ROW_LINEAGE_SQL = f"""
SELECT line_id, final_zone, coalesce(date_repair = 'repaired', FALSE) AS date_repaired,
       coalesce(type_recovery = 'recovered', FALSE) AS type_recovered
FROM ({CLASSIFIED_SQL})
"""

DEAD_LETTER_REPORT_SQL = f"""
SELECT line_id, CASE WHEN final_zone = 'date_dead_letter' THEN 'date' ELSE 'type' END AS dead_letter,
       CASE WHEN final_zone = 'date_dead_letter' THEN publicationDate ELSE type END AS failed_value
FROM ({CLASSIFIED_SQL}) WHERE final_zone IN ('date_dead_letter', 'type_dead_letter')
"""

MASTER_DEDUP_SQL = f"""
SELECT type, freq, px, r, rDesc, ps, TotalRecords, isOriginal, publicationDate, isPartnerDetail, count(*) AS copies
FROM ({JOB_CHAIN_SQL}) GROUP BY ALL
"""

PREVIEW_SQL = f"""
SELECT line_id, type, freq, px, r, rDesc, ps, TotalRecords, isOriginal, parsed_date AS publicationDate, isPartnerDetail
FROM ({CLASSIFIED_SQL}) WHERE date_gate = 'rejected' ORDER BY line_id LIMIT 20
"""

LANDING_FILE_STATS_SQL = f"""
SELECT l.path, l.lines, l.skipped,
       coalesce(c.malformed, 0) AS malformed, coalesce(c.accepted, 0) AS accepted,
       coalesce(c.rejected, 0) AS rejected, coalesce(c.unknown, 0) AS unknown
FROM (
  SELECT path, count(*) AS lines, count(*) FILTER (WHERE raw = '') AS skipped FROM ({_STRIPPED}) GROUP BY path
) l LEFT JOIN (
  SELECT path,
         count(*) FILTER (WHERE date_gate = 'malformed') AS malformed,
         count(*) FILTER (WHERE date_gate = 'accepted') AS accepted,
         count(*) FILTER (WHERE date_gate = 'rejected') AS rejected,
         count(*) FILTER (WHERE date_gate = 'unknown') AS unknown
  FROM ({CLASSIFIED_SQL}) GROUP BY path
) c USING (path)
"""

DUPLICATE_LANDING_LINES_SQL = """
SELECT line, count(*) AS copies, count(DISTINCT path) AS files
FROM landing_lines WHERE line <> '' GROUP BY line HAVING count(*) > 1
"""

OUTCOME_TALLY_SQL = f"""
WITH c AS (SELECT * FROM ({CLASSIFIED_SQL}))
SELECT 'date_gate' AS job, count(*) AS total,
       count(*) FILTER (WHERE date_gate = 'accepted') AS accepted,
       count(*) FILTER (WHERE date_gate = 'rejected') AS rejected,
       count(*) FILTER (WHERE date_gate = 'unknown') AS unknown,
       count(*) FILTER (WHERE date_gate = 'malformed') AS malformed FROM c
UNION ALL
SELECT 'date_repair', count(*) FILTER (WHERE date_repair IS NOT NULL),
       count(*) FILTER (WHERE date_repair = 'repaired'), count(*) FILTER (WHERE date_repair = 'dead'), 0, 0 FROM c
UNION ALL
SELECT 'type_gate', count(*) FILTER (WHERE type_gate IS NOT NULL),
       count(*) FILTER (WHERE type_gate = 'accepted'), count(*) FILTER (WHERE type_gate = 'rejected'),
       count(*) FILTER (WHERE type_gate = 'unknown'), 0 FROM c
UNION ALL
SELECT 'type_recovery', count(*) FILTER (WHERE type_recovery IS NOT NULL),
       count(*) FILTER (WHERE type_recovery = 'recovered'), count(*) FILTER (WHERE type_recovery = 'unrecovered'), 0, 0 FROM c
"""

ZONE_RECONCILIATION_SQL = f"""
WITH c AS (SELECT * FROM ({CLASSIFIED_SQL}))
SELECT 'landing' AS zone, count(*) AS rows FROM c
UNION ALL SELECT 'raw', count(*) FILTER (WHERE date_gate = 'accepted' OR date_repair = 'repaired') FROM c
UNION ALL SELECT 'date_quarantine', count(*) FILTER (WHERE date_gate = 'rejected') FROM c
UNION ALL SELECT 'date_dead_letter', count(*) FILTER (WHERE final_zone = 'date_dead_letter') FROM c
UNION ALL SELECT 'date_unknown', count(*) FILTER (WHERE final_zone = 'date_unknown') FROM c
UNION ALL SELECT 'master', count(*) FILTER (WHERE final_zone = 'master') FROM c
UNION ALL SELECT 'type_quarantine', count(*) FILTER (WHERE type_gate = 'rejected') FROM c
UNION ALL SELECT 'type_dead_letter', count(*) FILTER (WHERE final_zone = 'type_dead_letter') FROM c
UNION ALL SELECT 'type_unknown', count(*) FILTER (WHERE final_zone = 'type_unknown') FROM c
UNION ALL SELECT 'malformed', count(*) FILTER (WHERE final_zone = 'malformed') FROM c
"""

METRICS_PUBLISH_SQL = f"""
WITH t AS ({OUTCOME_TALLY_SQL})
SELECT job, CASE WHEN job LIKE 'date%' THEN 'test' ELSE 'kafkatopic1' END AS topic, '1' AS key,
       CASE job
         WHEN 'date_gate' THEN 'Registros sin errores: ' || accepted || ' Registros con errores: ' || rejected
         WHEN 'date_repair' THEN ' Registros recuperados: ' || accepted || chr(10) || 'Registros no recuperados: ' || (total - accepted) || chr(10)
         WHEN 'type_gate' THEN 'Registros sin errores: ' || accepted || ' Registros con errores: ' || rejected
         ELSE 'Proceso de recuoperacion: Registros recuperadps: ' || accepted || ' Registros con errores: ' || rejected
       END AS value
FROM t
"""
