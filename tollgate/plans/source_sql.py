"""DuckDB SQL stating the results of the source-table jobs, over a view per table.

These texts are independent statements of what the jobs compute; the tests run
them over the same Parquet tables and compare.  The deny-list class of the type
rule is written ``[-0-9_a-z]``, its unambiguous form.
"""

# Rule patterns as DuckDB regexes (partial match, like Spark's rlike).
_DATE_OK = "'([0-9]{4})-([0-9]{2})-([0-9]{2})T([0]{2}):([0]{2}):([0]{2})'"
_DATE_DMY = "'([0-9]{2})-([0-9]{2})-([0-9]{4})T([0-9]{2}):([0-9]{2}):([0-9]{2})'"
_TYPE_BAD = "'[-0-9_a-z]'"
_TYPE_RECOVER = "'([A-Za-z]*)-([0-9]{2,4})'"
_REWRITE = r"regexp_replace(publicationDate, " + _DATE_DMY + r", '\3-\2-\1T\4:\5:\6', 'g')"

_COLS = "type, freq, px, r, rDesc, ps, TotalRecords, isOriginal, publicationDate, isPartnerDetail"

DATE_ACCEPT_SQL = f"SELECT {_COLS} FROM trade_records WHERE regexp_matches(publicationDate, {_DATE_OK})"

DATE_REJECT_SQL = (
    f"SELECT {_COLS} FROM trade_records "
    f"WHERE publicationDate IS NOT NULL AND NOT regexp_matches(publicationDate, {_DATE_OK})"
)

TYPE_ACCEPT_SQL = f"SELECT {_COLS} FROM trade_records WHERE type IS NOT NULL AND NOT regexp_matches(type, {_TYPE_BAD})"

TYPE_REJECT_SQL = f"SELECT {_COLS} FROM trade_records WHERE regexp_matches(type, {_TYPE_BAD})"

TYPE_RECOVERABLE_SQL = f"{TYPE_REJECT_SQL} AND regexp_matches(type, {_TYPE_RECOVER})"

TYPE_UNRECOVERABLE_SQL = f"{TYPE_REJECT_SQL} AND NOT regexp_matches(type, {_TYPE_RECOVER})"

REGEX_MATCH_SQL = f"""
SELECT type, publicationDate,
       regexp_matches(publicationDate, {_DATE_OK}) AS date_ok,
       regexp_matches(publicationDate, {_DATE_DMY}) AS date_dmy,
       regexp_matches(type, {_TYPE_BAD}) AS type_bad,
       regexp_matches(type, {_TYPE_RECOVER}) AS type_recover
FROM trade_records
"""

DATE_REWRITE_SQL = f"""
SELECT type, freq, px, r, rDesc, ps, TotalRecords, isOriginal, {_REWRITE} AS publicationDate, isPartnerDetail
FROM trade_records
"""

COUNT_TOTAL_SQL = "SELECT count(*) AS total FROM trade_records"

COUNT_OUTCOMES_SQL = f"""
SELECT 'date' AS rule,
       count(*) FILTER (WHERE regexp_matches(publicationDate, {_DATE_OK})) AS passed,
       count(*) FILTER (WHERE publicationDate IS NOT NULL AND NOT regexp_matches(publicationDate, {_DATE_OK})) AS failed,
       count(*) FILTER (WHERE publicationDate IS NULL) AS nulls
FROM trade_records
UNION ALL
SELECT 'type',
       count(*) FILTER (WHERE type IS NOT NULL AND NOT regexp_matches(type, {_TYPE_BAD})),
       count(*) FILTER (WHERE regexp_matches(type, {_TYPE_BAD})),
       count(*) FILTER (WHERE type IS NULL)
FROM trade_records
"""

COUNT_REMAINDER_SQL = f"""
SELECT count(*) AS input_rows,
       count(*) FILTER (WHERE regexp_matches({_REWRITE}, {_DATE_OK})) AS repaired,
       count(*) - count(*) FILTER (WHERE regexp_matches({_REWRITE}, {_DATE_OK})) AS remainder
FROM trade_records
WHERE publicationDate IS NULL OR NOT regexp_matches(publicationDate, {_DATE_OK})
"""

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE \"{c}\" = '')" if c in ("type", "freq", "px", "rDesc", "publicationDate") else "CAST(NULL AS BIGINT)")
    + " AS empties, count(*) AS rows FROM trade_records"
    for c in ["type", "freq", "px", "r", "rDesc", "ps", "TotalRecords", "isOriginal", "publicationDate", "isPartnerDetail"]
)

DUPLICATE_SOURCE_ROWS_SQL = f"SELECT {_COLS}, count(*) AS copies FROM trade_records GROUP BY ALL HAVING count(*) > 1"

DATE_SHAPE_PROFILE_SQL = f"""
SELECT regexp_replace(publicationDate, '[0-9]', '9', 'g') AS shape,
       count(*) AS rows,
       count(*) FILTER (WHERE regexp_matches(publicationDate, {_DATE_OK})) AS accepted,
       count(*) FILTER (WHERE publicationDate IS NOT NULL AND NOT regexp_matches(publicationDate, {_DATE_OK})) AS rejected,
       count(*) FILTER (WHERE publicationDate IS NULL) AS unknown,
       count(*) FILTER (WHERE publicationDate IS NOT NULL AND NOT regexp_matches(publicationDate, {_DATE_OK})
                        AND regexp_matches({_REWRITE}, {_DATE_OK})) AS repaired
FROM trade_records GROUP BY 1
"""

TYPE_VALUE_PROFILE_SQL = f"""
SELECT type, count(*) AS rows,
       CASE WHEN type IS NULL THEN 'unknown' WHEN regexp_matches(type, {_TYPE_BAD}) THEN 'rejected' ELSE 'accepted' END AS gate,
       CASE WHEN regexp_matches(type, {_TYPE_BAD}) THEN regexp_matches(type, {_TYPE_RECOVER}) END AS recoverable
FROM trade_records GROUP BY type
"""

_PERIOD_YEAR = "CASE WHEN ps BETWEEN 1000 AND 9999 THEN ps WHEN ps BETWEEN 100000 AND 999999 THEN ps // 100 END"

DATE_PASS_BY_PERIOD_SQL = f"""
SELECT CAST({_PERIOD_YEAR} AS INTEGER) AS year,
       count(*) AS rows,
       count(*) FILTER (WHERE regexp_matches(publicationDate, {_DATE_OK})) AS direct,
       count(*) FILTER (WHERE NOT regexp_matches(publicationDate, {_DATE_OK}) AND regexp_matches({_REWRITE}, {_DATE_OK})) AS repaired,
       count(*) FILTER (WHERE publicationDate IS NULL) AS null_dates,
       (count(*) FILTER (WHERE regexp_matches(publicationDate, {_DATE_OK}))
        + count(*) FILTER (WHERE NOT regexp_matches(publicationDate, {_DATE_OK}) AND regexp_matches({_REWRITE}, {_DATE_OK})))
        / count(*) AS pass_share
FROM trade_records GROUP BY 1
"""

REPORTER_NAME_CONFLICTS_SQL = """
SELECT r, count(*) AS name_count, list_sort(list(rDesc)) AS names
FROM (SELECT DISTINCT r, rDesc FROM trade_records WHERE r IS NOT NULL AND rDesc IS NOT NULL)
GROUP BY r HAVING count(*) > 1
"""

TOPK_REPORTERS_BY_REJECTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rejected DESC, r) AS INTEGER) AS rank, r, rejected, rows, rejected / rows AS share
FROM (
  SELECT r,
         count(*) FILTER (WHERE publicationDate IS NOT NULL AND NOT regexp_matches(publicationDate, {_DATE_OK})) AS rejected,
         count(*) AS rows
  FROM trade_records WHERE r IS NOT NULL GROUP BY r
)
ORDER BY rejected DESC, r LIMIT 10
"""

APPROX_HEAVY_REPORTERS_SQL = """
SELECT r, CAST(count(*) AS DOUBLE) AS rows_estimate, count(*) / (SELECT count(*) FROM trade_records) AS share
FROM trade_records WHERE r IS NOT NULL GROUP BY r
HAVING count(*) >= 0.05 * (SELECT count(*) FROM trade_records)
"""

APPROX_DISTINCT_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT \"{c}\") AS DOUBLE) AS distinct_values FROM trade_records"
    for c in ["type", "freq", "px", "r", "rDesc", "ps", "TotalRecords", "isOriginal", "publicationDate", "isPartnerDetail"]
)

# Every source row with its fate in the chain (a common table expression).
CLASSIFIED_SOURCE_SQL = f"""
WITH g AS (
  SELECT *,
         CASE WHEN publicationDate IS NULL THEN 'unknown'
              WHEN regexp_matches(publicationDate, {_DATE_OK}) THEN 'accepted' ELSE 'rejected' END AS date_gate,
         {_REWRITE} AS rewritten
  FROM trade_records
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
SELECT type, freq, px, r, rDesc, ps, TotalRecords, isOriginal, stored_date AS publicationDate, isPartnerDetail,
       date_gate, date_repair, type_gate, type_recovery,
       CASE WHEN date_gate = 'unknown' THEN 'date_unknown'
            WHEN date_repair = 'dead' THEN 'date_dead_letter'
            WHEN type_gate = 'unknown' THEN 'type_unknown'
            WHEN type_gate = 'accepted' OR type_recovery = 'recovered' THEN 'master'
            ELSE 'type_dead_letter' END AS final_zone
FROM tr
"""

SOURCE_TO_MASTER_SQL = f"SELECT {_COLS} FROM ({CLASSIFIED_SOURCE_SQL}) WHERE final_zone = 'master'"

RELEASE_HISTORY_SQL = f"""
WITH m AS (SELECT DISTINCT *, left(regexp_extract(publicationDate, {_DATE_OK}), 10) AS publication_day FROM ({SOURCE_TO_MASTER_SQL})),
d AS (
  SELECT *, lead(publication_day) OVER (PARTITION BY type, freq, px, r, ps ORDER BY publication_day) AS superseded_on
  FROM (SELECT DISTINCT type, freq, px, r, ps, publication_day FROM m)
)
SELECT m.*, d.superseded_on FROM m JOIN d ON m.type IS NOT DISTINCT FROM d.type AND m.freq IS NOT DISTINCT FROM d.freq
  AND m.px IS NOT DISTINCT FROM d.px AND m.r IS NOT DISTINCT FROM d.r AND m.ps IS NOT DISTINCT FROM d.ps AND m.publication_day = d.publication_day
"""

REPORTER_QUALITY_SQL = f"""
SELECT r, count(*) AS rows,
       count(*) FILTER (WHERE final_zone = 'master') AS master_rows,
       count(*) FILTER (WHERE final_zone = 'date_dead_letter') AS date_dead,
       count(*) FILTER (WHERE final_zone = 'type_dead_letter') AS type_dead,
       count(*) FILTER (WHERE final_zone IN ('date_unknown', 'type_unknown')) AS unknown
FROM ({CLASSIFIED_SOURCE_SQL}) GROUP BY r
"""

_FIRST_OK = f"regexp_extract(publicationDate, {_DATE_OK}, 0)"

PERIOD_AVAILABILITY_SQL = f"""
SELECT r, freq, ps, count(*) AS datasets, count(DISTINCT px) AS classifications,
       max(substr(nullif({_FIRST_OK}, ''), 1, 10)) AS latest_day
FROM ({SOURCE_TO_MASTER_SQL})
WHERE r IS NOT NULL AND freq IS NOT NULL AND ps IS NOT NULL
GROUP BY r, freq, ps
"""

LATE_PUBLICATIONS_SQL = f"""
SELECT r, rDesc, ps, publication_year, CAST(publication_year - py AS INTEGER) AS lag_years
FROM (
  SELECT r, rDesc, ps, {_PERIOD_YEAR} AS py,
         CAST(substr(nullif({_FIRST_OK}, ''), 1, 4) AS INTEGER) AS publication_year
  FROM ({SOURCE_TO_MASTER_SQL}) WHERE ps IS NOT NULL
)
WHERE publication_year - py >= 5
"""

REPORTER_PERIOD_GAPS_SQL = f"""
WITH y AS (
  SELECT DISTINCT r, ps AS year FROM ({SOURCE_TO_MASTER_SQL})
  WHERE r IS NOT NULL AND freq = 'A' AND ps BETWEEN 1000 AND 9999
), s AS (SELECT r, min(year) AS lo, max(year) AS hi FROM y GROUP BY r)
SELECT s.r, CAST(g.missing_year AS INTEGER) AS missing_year
FROM s, LATERAL (SELECT unnest(range(s.lo + 1, s.hi)) AS missing_year) g
WHERE NOT EXISTS (SELECT 1 FROM y WHERE y.r = s.r AND y.year = g.missing_year)
"""

APPROX_TOTAL_QUANTILES_SQL = f"""
SELECT q, CAST(quantile_disc(TotalRecords, q) AS INTEGER) AS value
FROM ({SOURCE_TO_MASTER_SQL}), (SELECT unnest([0.5, 0.9, 0.99]) AS q)
WHERE TotalRecords IS NOT NULL GROUP BY q
"""

METRICS_FORMAT_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE date_gate = 'accepted') AS da,
         count(*) FILTER (WHERE date_gate = 'rejected') AS dr,
         count(*) FILTER (WHERE date_repair = 'repaired') AS rp,
         count(*) FILTER (WHERE type_gate = 'accepted') AS ta,
         count(*) FILTER (WHERE type_gate = 'rejected') AS tj,
         count(*) FILTER (WHERE type_recovery = 'recovered') AS rc,
         count(*) FILTER (WHERE type_recovery = 'unrecovered') AS ur
  FROM ({CLASSIFIED_SOURCE_SQL})
)
SELECT 'date_gate' AS job, 'Registros sin errores: ' || da || ' Registros con errores: ' || dr AS value FROM c
UNION ALL SELECT 'date_repair', ' Registros recuperados: ' || rp || chr(10) || 'Registros no recuperados: ' || (dr - rp) || chr(10) FROM c
UNION ALL SELECT 'type_gate', 'Registros sin errores: ' || ta || ' Registros con errores: ' || tj FROM c
UNION ALL SELECT 'type_recovery', 'Proceso de recuoperacion: Registros recuperadps: ' || rc || ' Registros con errores: ' || ur FROM c
"""

_REPAIRED_ROWS = f"""
SELECT type, freq, px, r, rDesc, ps, TotalRecords, isOriginal, {_REWRITE} AS publicationDate, isPartnerDetail
FROM trade_records
WHERE publicationDate IS NOT NULL AND NOT regexp_matches(publicationDate, {_DATE_OK})
  AND regexp_matches({_REWRITE}, {_DATE_OK})
"""

AVRO_APPEND_SQL = f"{DATE_ACCEPT_SQL} UNION ALL {_REPAIRED_ROWS}"

PARQUET_WRITE_SQL = f"{DATE_ACCEPT_SQL} AND NOT regexp_matches(type, {_TYPE_BAD})"

PARQUET_APPEND_SQL = (
    f"{PARQUET_WRITE_SQL} UNION ALL {DATE_ACCEPT_SQL} AND regexp_matches(type, {_TYPE_BAD}) "
    f"AND regexp_matches(type, {_TYPE_RECOVER})"
)

COUNT_APPEND_DELTA_SQL = f"""
SELECT (SELECT count(*) FROM ({DATE_ACCEPT_SQL})) AS before,
       (SELECT count(*) FROM ({_REPAIRED_ROWS})) AS appended,
       (SELECT count(*) FROM ({DATE_ACCEPT_SQL})) + (SELECT count(*) FROM ({_REPAIRED_ROWS})) AS after
"""

SOURCE_TABLE_SQL = f"SELECT {_COLS} FROM trade_records"

# Each source row as the export writes it: headerless, comma-separated, quoted where needed.
JOB_EXTRACT_SQL = "SELECT " + " || ',' || ".join(
    [
        'CASE WHEN "type" IS NULL THEN \'\' WHEN "type" = \'\' OR contains("type", \',\') OR contains("type", \'"\') OR contains("type", chr(13)) OR contains("type", chr(10)) THEN \'"\' || replace("type", \'"\', \'""\') || \'"\' ELSE "type" END',
        'CASE WHEN "freq" IS NULL THEN \'\' WHEN "freq" = \'\' OR contains("freq", \',\') OR contains("freq", \'"\') OR contains("freq", chr(13)) OR contains("freq", chr(10)) THEN \'"\' || replace("freq", \'"\', \'""\') || \'"\' ELSE "freq" END',
        'CASE WHEN "px" IS NULL THEN \'\' WHEN "px" = \'\' OR contains("px", \',\') OR contains("px", \'"\') OR contains("px", chr(13)) OR contains("px", chr(10)) THEN \'"\' || replace("px", \'"\', \'""\') || \'"\' ELSE "px" END',
        'coalesce(CAST("r" AS VARCHAR), \'\')',
        'CASE WHEN "rDesc" IS NULL THEN \'\' WHEN "rDesc" = \'\' OR contains("rDesc", \',\') OR contains("rDesc", \'"\') OR contains("rDesc", chr(13)) OR contains("rDesc", chr(10)) THEN \'"\' || replace("rDesc", \'"\', \'""\') || \'"\' ELSE "rDesc" END',
        'coalesce(CAST("ps" AS VARCHAR), \'\')',
        'coalesce(CAST("TotalRecords" AS VARCHAR), \'\')',
        'coalesce(CAST("isOriginal" AS VARCHAR), \'\')',
        'CASE WHEN "publicationDate" IS NULL THEN \'\' WHEN "publicationDate" = \'\' OR contains("publicationDate", \',\') OR contains("publicationDate", \'"\') OR contains("publicationDate", chr(13)) OR contains("publicationDate", chr(10)) THEN \'"\' || replace("publicationDate", \'"\', \'""\') || \'"\' ELSE "publicationDate" END',
        'coalesce(CAST("isPartnerDetail" AS VARCHAR), \'\')',
    ]
) + " AS line FROM trade_records"
