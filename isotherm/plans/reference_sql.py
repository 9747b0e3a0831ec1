"""Shared DuckDB SQL fragments for the reference queries that tests compare the jobs with.

Each job module keeps its reference query as a top-level ``*_SQL`` constant next to the job.
The SQL runs over the landed tables registered as views under their table names, and states
the result independently of the Spark code: it parses lines and JSON with DuckDB's own
functions.
"""

# Archive lines, one per (file, line_no), with every parsed field.
ARCHIVE_PARSED = """
lines AS (SELECT DISTINCT file, line_no, line FROM archive_lines),
parsed AS (
  SELECT file, line_no, line,
    CASE WHEN length(line) < 93 THEN 'short'
         WHEN NOT regexp_full_match(substr(line, 88, 5), '[+-]?[0-9]+') THEN 'bad_temperature' END AS reason,
    substr(line, 5, 11) AS station_id, substr(line, 16, 4) AS year, substr(line, 20, 2) AS month,
    substr(line, 22, 2) AS day, substr(line, 93, 1) AS quality,
    CASE WHEN length(line) >= 93 AND regexp_full_match(substr(line, 88, 5), '[+-]?[0-9]+')
         THEN CAST(substr(line, 88, 5) AS INTEGER) END AS temperature,
    CAST(try_strptime(substr(line, 16, 8), '%Y%m%d') AS DATE) AS obs_date,
    CAST(try_strptime(substr(line, 16, 12), '%Y%m%d%H%M') AS TIMESTAMP) AS obs_time
  FROM lines),
wf AS (SELECT * FROM parsed WHERE reason IS NULL),
valid AS (SELECT * FROM wf WHERE temperature <> 9999 AND quality IN ('0', '1', '4', '5', '9')),
vd AS (SELECT * FROM valid WHERE obs_date IS NOT NULL)
"""

# Observation messages, one per seq, decoded; year = message key.
MESSAGES_DECODED = """
msgs AS (SELECT DISTINCT seq, msg_key, msg_value, published_at,
          CASE WHEN json_valid(msg_value) THEN msg_value END AS jv FROM observation_messages),
dec AS (
  SELECT seq, msg_key, msg_key AS year, published_at, msg_value,
    coalesce(json_type(jv) = 'OBJECT', false) AS is_object,
    json_extract_string(jv, '$.stationID') AS station_id,
    json_extract_string(jv, '$.year') AS json_year,
    json_extract_string(jv, '$.month') AS month,
    json_extract_string(jv, '$.day') AS day,
    json_extract_string(jv, '$.qualityRecord') AS quality,
    CASE WHEN json_type(jv, '$.temperature') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(json_extract(jv, '$.temperature') AS INTEGER) END AS temperature
  FROM msgs),
decd AS (
  SELECT *, CAST(try_strptime(json_year || '-' || month || '-' || day, '%Y-%m-%d') AS DATE) AS obs_date
  FROM dec),
wt AS (SELECT * FROM decd WHERE is_object AND temperature IS NOT NULL),
vm AS (SELECT * FROM wt WHERE temperature <> 9999 AND quality IN ('0', '1', '4', '5', '9')),
vmd AS (SELECT * FROM vm WHERE obs_date IS NOT NULL)
"""

# Station readings with the current station and the one in force when they arrived.
READINGS_PARSED = """
rp AS (SELECT seq, msg_key AS station_id, published_at, msg_value, strpos(msg_value, ';') AS sc
       FROM reading_messages),
rt AS (SELECT seq, station_id, published_at,
         CASE WHEN sc > 0 THEN substr(msg_value, 1, sc - 1) END AS ts_text,
         CASE WHEN sc > 0 THEN trim(substr(msg_value, sc + 1), ' \t') END AS t_text FROM rp),
readings AS (SELECT seq, station_id, published_at,
         CAST(try_strptime(regexp_replace(ts_text, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') AS TIMESTAMPTZ) AS ts,
         CASE WHEN regexp_full_match(t_text, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(t_text AS DOUBLE) END AS temperature
       FROM rt),
pr AS (SELECT * FROM readings WHERE station_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL),
latest AS (SELECT msg_key AS station_id, msg_value, seq AS updated_seq FROM station_messages
           QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY seq DESC) = 1),
registry AS (SELECT station_id, json_extract_string(msg_value, '$.name') AS name, updated_seq FROM latest
             WHERE msg_value IS NOT NULL),
enriched AS (SELECT pr.seq, pr.station_id, r.name AS station_name, pr.ts, pr.temperature FROM pr
             JOIN registry r USING (station_id)),
as_of AS (SELECT pr.seq, pr.station_id, pr.published_at, pr.ts, pr.temperature,
           (SELECT s.msg_value FROM station_messages s WHERE s.msg_key = pr.station_id
            AND s.published_at <= pr.published_at ORDER BY s.published_at DESC, s.seq DESC LIMIT 1) AS msg_value,
           (SELECT count(*) FROM station_messages s WHERE s.msg_key = pr.station_id
            AND s.published_at <= pr.published_at) AS n_before
         FROM pr),
asof_joined AS (SELECT seq, station_id, json_extract_string(msg_value, '$.name') AS station_name, ts, temperature
                FROM as_of WHERE msg_value IS NOT NULL),
minmax AS (SELECT station_id, station_name, min(temperature) AS min_temperature, max(temperature) AS max_temperature
           FROM enriched GROUP BY station_id, station_name)
"""
