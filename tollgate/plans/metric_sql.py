"""DuckDB SQL stating the results of the metrics-topic jobs, over a ``metric_log`` view."""

METRICS_REPLAY_SQL = """
SELECT topic, "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS value
FROM metric_log WHERE topic IN ('test', 'kafkatopic1')
"""

_GATE = r"'^Registros sin errores: ([0-9]+) Registros con errores: ([0-9]+)$'"
_REPAIR = "'^ Registros recuperados: ([0-9]+)\\nRegistros no recuperados: ([0-9]+)\\n$'"
_RECOVERY = r"'^Proceso de recuoperacion: Registros recuperadps: ([0-9]+) Registros con errores: ([0-9]+)$'"

METRICS_PARSE_SQL = f"""
WITH d AS (
  SELECT topic, "partition", "offset", "timestamp", decode(value) AS v FROM metric_log
), m AS (
  SELECT *,
    CASE WHEN regexp_full_match(v, {_GATE}) THEN (CASE topic WHEN 'test' THEN 'date_gate' WHEN 'kafkatopic1' THEN 'type_gate' END)
         WHEN regexp_full_match(v, E{_REPAIR}) THEN 'date_repair'
         WHEN regexp_full_match(v, {_RECOVERY}) THEN 'type_recovery' END AS job,
    CASE WHEN regexp_full_match(v, {_GATE}) THEN {_GATE}
         WHEN regexp_full_match(v, E{_REPAIR}) THEN E{_REPAIR}
         WHEN regexp_full_match(v, {_RECOVERY}) THEN {_RECOVERY} END AS pat
  FROM d
)
SELECT topic, "partition", "offset", "timestamp", job,
       TRY_CAST(regexp_extract(v, pat, 1) AS BIGINT) AS passed,
       TRY_CAST(regexp_extract(v, pat, 2) AS BIGINT) AS failed
FROM m
"""

METRICS_REDELIVERIES_SQL = """
SELECT x.topic, x."partition", x."offset", min(y."offset") AS original_offset
FROM metric_log x JOIN metric_log y
  ON x.topic = y.topic AND x."partition" = y."partition" AND y."offset" < x."offset"
 AND x.key IS NOT DISTINCT FROM y.key AND x.value IS NOT DISTINCT FROM y.value
 AND abs(epoch_ms(x."timestamp") - epoch_ms(y."timestamp")) <= 10000
GROUP BY 1, 2, 3
"""

METRICS_LATEST_PER_JOB_SQL = f"""
SELECT job, topic, "partition", "offset", "timestamp", passed, failed FROM (
  SELECT *, row_number() OVER (PARTITION BY job ORDER BY "timestamp" DESC, topic ASC, "partition" DESC, "offset" DESC) AS rn
  FROM ({METRICS_PARSE_SQL}) WHERE job IS NOT NULL
) WHERE rn = 1
"""

METRICS_LATE_RECORDS_SQL = """
SELECT topic, "partition", "offset", "timestamp", epoch_ms(prev_max) - epoch_ms("timestamp") AS lateness_ms FROM (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM metric_log
) WHERE prev_max > "timestamp"
"""

_FLAGGED = f"""
SELECT p.*, r.original_offset IS NOT NULL AS redelivered
FROM ({METRICS_PARSE_SQL}) p
LEFT JOIN ({METRICS_REDELIVERIES_SQL}) r USING (topic, "partition", "offset")
"""

METRICS_DAILY_SQL = f"""
SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       count(*) AS messages,
       count(job) AS parsed,
       count(*) FILTER (WHERE redelivered) AS redeliveries,
       coalesce(sum(passed) FILTER (WHERE job IS NOT NULL AND NOT redelivered), 0) AS passed_sum,
       coalesce(sum(failed) FILTER (WHERE job IS NOT NULL AND NOT redelivered), 0) AS failed_sum
FROM ({_FLAGGED}) GROUP BY 1, 2
"""

METRICS_RECOVERY_RATES_SQL = f"""
SELECT job, month, messages, recovered, unrecovered,
       CASE WHEN recovered + unrecovered <> 0 THEN recovered / (recovered + unrecovered) END AS recovery_share
FROM (
  SELECT job, CAST(date_trunc('month', CAST(timezone('UTC', "timestamp") AS DATE)) AS DATE) AS month,
         count(*) AS messages, sum(passed) AS recovered, sum(failed) AS unrecovered
  FROM ({_FLAGGED})
  WHERE job IN ('date_repair', 'type_recovery') AND NOT redelivered
  GROUP BY 1, 2
)
"""

STREAM_METRICS_TALLY_SQL = f"""
SELECT topic, job, count(*) AS messages, sum(passed) AS passed_sum, sum(failed) AS failed_sum
FROM ({_FLAGGED}) WHERE NOT redelivered GROUP BY 1, 2
"""

def _linked(starts: str, followers: str) -> str:
    """Each follower with the latest start of its total within 24 hours; of several, the earliest stays."""
    return f"""
SELECT start, arg_min(id, (ms, id)) AS id FROM (
  SELECT f.id, f.ms, arg_max(s.id, (s.ms, s.id)) AS start
  FROM ({followers}) f JOIN ({starts}) s ON s.total = f.passed + f.failed AND f.ms - s.ms BETWEEN 0 AND 86400000
  GROUP BY f.id, f.ms
) GROUP BY start
"""


# Chain runs: messages that report the same number of rows belong together.
METRICS_RUN_RECONSTRUCT_SQL = f"""
WITH m AS (
  SELECT job, passed, failed, "timestamp" AS ts, epoch_ms("timestamp") AS ms, {{'t': topic, 'p': "partition", 'o': "offset"}} AS id
  FROM ({_FLAGGED}) WHERE job IS NOT NULL AND NOT redelivered
), dg AS (SELECT * FROM m WHERE job = 'date_gate'
), dr AS (SELECT * FROM m WHERE job = 'date_repair'
), tg AS (SELECT * FROM m WHERE job = 'type_gate'
), tr AS (SELECT * FROM m WHERE job = 'type_recovery'
), d AS (
  SELECT dg.id, dg.ms, dg.ts, dg.passed AS a, dg.failed AS b, dr.id AS id2, dr.ts AS ts2, dr.passed AS a2, dr.failed AS b2
  FROM dg LEFT JOIN ({_linked("SELECT *, failed AS total FROM dg", "SELECT * FROM dr")}) l ON dg.id = l.start FULL JOIN dr ON dr.id = l.id
), t AS (
  SELECT tg.id, tg.ts, tg.passed AS a3, tg.failed AS b3, tr.id AS id4, tr.ts AS ts4, tr.passed AS a4, tr.failed AS b4
  FROM tg LEFT JOIN ({_linked("SELECT *, failed AS total FROM tg", "SELECT * FROM tr")}) l ON tg.id = l.start FULL JOIN tr ON tr.id = l.id
), exact AS (
  {_linked("SELECT id, ms, a AS total FROM d UNION SELECT id, ms, a + a2 FROM d", "SELECT * FROM tg")}
), by_time AS (
  {_linked("SELECT id, ms, 0 AS total FROM dg WHERE id NOT IN (SELECT start FROM exact)",
           "SELECT id, ms, 0 AS passed, 0 AS failed FROM tg WHERE id NOT IN (SELECT id FROM exact)")}
), r AS (
  SELECT d.*, t.* EXCLUDE (id, ts), t.id AS id3, t.ts AS ts3
  FROM d LEFT JOIN (FROM exact UNION ALL FROM by_time) l ON d.id = l.start FULL JOIN t ON t.id = l.id
), n AS (
  SELECT *, coalesce(id, id2, id3, id4) AS first, id IS NOT NULL AND id2 IS NOT NULL AND id3 IS NOT NULL AND id4 IS NOT NULL AS complete
  FROM r
)
SELECT first.t AS topic, first.p AS "partition", first.o AS "offset", coalesce(ts, ts2, ts3, ts4) AS run_start,
       a AS date_accepted, b AS date_rejected, a2 AS date_repaired, b2 AS date_unrepaired,
       a3 AS type_accepted, b3 AS type_rejected, a4 AS type_recovered, b4 AS type_unrecovered,
       complete, complete AND coalesce(a3 + b3 <= a + a2, FALSE) AS counts_agree
FROM n
"""
