"""Reference SQL for the jobs whose results SQL can state exactly.

Each constant is a DuckDB query over the tables registered as views under
their own names (``sensor_messages``, ``cars``, ``car_models``,
``car_colors``).  The test suite runs them next to the Spark jobs and
compares the results.  Times come out as UTC timestamps without zone.
"""

# Typed readings decoded from the raw messages (one row per message).
READINGS_CTE = r"""
msg AS (
  SELECT topic_partition, topic_offset, timezone('UTC', arrival_time) AS arrival_time, payload,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS j
  FROM sensor_messages
),
typed AS (
  SELECT topic_partition, topic_offset, arrival_time, payload, j,
    CASE WHEN json_type(j, '$.event_id') = 'VARCHAR' THEN json_extract_string(j, '$.event_id') END AS event_id,
    CASE WHEN json_type(j, '$.event_time') = 'VARCHAR' THEN json_extract_string(j, '$.event_time') END AS event_time_text,
    CASE WHEN json_type(j, '$.car_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.car_id') AS BIGINT) END AS car_id,
    CASE WHEN json_type(j, '$.speed') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.speed') AS INTEGER) END AS speed,
    CASE WHEN json_type(j, '$.rpm') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.rpm') AS INTEGER) END AS rpm,
    CASE WHEN json_type(j, '$.gear') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.gear') AS INTEGER) END AS gear
  FROM msg
),
readings AS (
  SELECT topic_partition, topic_offset, arrival_time, event_id,
    CASE
      WHEN regexp_full_match(event_time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
        THEN try_strptime(event_time_text, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
      WHEN regexp_full_match(event_time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
        THEN try_strptime(event_time_text, '%Y-%m-%dT%H:%M:%S.%gZ')
    END AS event_time,
    car_id, speed, rpm, gear
  FROM typed
)"""

# Enriched rows: readings joined to cars, models and colours (inner joins).
ENRICHED_CTE = READINGS_CTE + r""",
enriched AS (
  SELECT c.color_id, c.model_id, r.car_id, r.event_id, r.event_time, r.speed, r.rpm, r.gear,
         c.driver_id, m.car_brand AS brand_name, m.car_model AS model_name, k.color_name,
         round(r.speed / 30) AS expected_gear,
         r.topic_partition, r.topic_offset, r.arrival_time
  FROM readings r
  JOIN cars c ON c.car_id = r.car_id
  JOIN car_models m ON m.model_id = c.model_id
  JOIN car_colors k ON k.color_id = c.color_id
),
flagged AS (
  SELECT *,
    coalesce(speed > 120, false) AS overspeed,
    coalesce(expected_gear <> gear, false) AS gear_mismatch,
    coalesce(rpm > 6000, false) AS over_rev
  FROM enriched
),
alerts AS (
  SELECT event_id, event_time, car_id, speed, rpm, gear, brand_name, model_name, color_name,
         CAST(expected_gear AS FLOAT) AS expected_gear, driver_id, color_id, model_id,
         overspeed, gear_mismatch, over_rev, topic_partition, topic_offset
  FROM flagged
  WHERE overspeed OR gear_mismatch OR over_rev
)"""

ENRICHED_COLUMNS = ("color_id, model_id, car_id, event_id, event_time, speed, rpm, gear, "
                    "driver_id, brand_name, model_name, color_name, expected_gear")
ALERT_COLUMNS = ("event_id, event_time, car_id, speed, rpm, gear, brand_name, model_name, "
                 "color_name, expected_gear")

DECODED_READINGS_SQL = f"WITH {READINGS_CTE} SELECT * FROM readings"

ENRICHED_READINGS_SQL = f"WITH {ENRICHED_CTE} SELECT {ENRICHED_COLUMNS} FROM enriched"

ALERTS_SQL = f"WITH {ENRICHED_CTE} SELECT {ALERT_COLUMNS} FROM alerts"

OVERSPEED_READINGS_SQL = (f"WITH {ENRICHED_CTE} SELECT {ALERT_COLUMNS.replace('expected_gear', 'CAST(expected_gear AS FLOAT) AS expected_gear')} "
                          "FROM enriched WHERE speed > 120")

GEAR_MISMATCH_READINGS_SQL = (f"WITH {ENRICHED_CTE} SELECT {ALERT_COLUMNS.replace('expected_gear', 'CAST(expected_gear AS FLOAT) AS expected_gear')} "
                              "FROM enriched WHERE expected_gear <> gear")

OVER_REV_READINGS_SQL = (f"WITH {ENRICHED_CTE} SELECT {ALERT_COLUMNS.replace('expected_gear', 'CAST(expected_gear AS FLOAT) AS expected_gear')} "
                         "FROM enriched WHERE rpm > 6000")

ALERT_RULE_FLAGS_SQL = f"""WITH {ENRICHED_CTE}
SELECT event_id, event_time, car_id, driver_id, speed, rpm, gear, expected_gear,
       overspeed, gear_mismatch, over_rev,
       CAST(overspeed AS INTEGER) + CAST(gear_mismatch AS INTEGER) + CAST(over_rev AS INTEGER) AS rules_fired
FROM alerts"""


def _summary(source: str, bucket: str) -> str:
    return f"""
SELECT {bucket} AS window_start, {bucket} + INTERVAL 15 MINUTE AS window_end,
       count(*) AS num_of_rows,
       count(*) FILTER (WHERE lower(color_name) = 'black') AS num_of_black,
       count(*) FILTER (WHERE lower(color_name) = 'white') AS num_of_white,
       count(*) FILTER (WHERE lower(color_name) = 'silver') AS num_of_silver,
       max(speed) AS maximum_speed, max(gear) AS maximum_gear, max(rpm) AS maximum_rpm
FROM {source}
WHERE event_time IS NOT NULL
GROUP BY 1, 2
ORDER BY 1"""


ALERT_SUMMARY_SQL = (f"WITH {ENRICHED_CTE}"
                     + _summary("alerts", "time_bucket(INTERVAL 15 MINUTE, event_time)"))

ROLLING_ALERT_SUMMARY_SQL = (
    f"WITH {ENRICHED_CTE}, slid AS ("
    " SELECT a.*, time_bucket(INTERVAL 5 MINUTE, event_time) - INTERVAL (5 * k) MINUTE AS ws"
    " FROM alerts a, range(3) t(k) WHERE event_time IS NOT NULL)"
    + _summary("slid", "ws"))

UNMATCHED_READINGS_SQL = f"""WITH {READINGS_CTE},
status AS (
  SELECT c.car_id,
         bool_or(m.model_id IS NOT NULL) AS any_known_model,
         bool_or(m.model_id IS NOT NULL AND k.color_id IS NOT NULL) AS any_full_match
  FROM cars c
  LEFT JOIN car_models m ON m.model_id = c.model_id
  LEFT JOIN car_colors k ON k.color_id = c.color_id
  WHERE c.car_id IS NOT NULL
  GROUP BY c.car_id
)
SELECT r.topic_partition, r.topic_offset, r.event_id, r.car_id,
  CASE WHEN r.car_id IS NULL THEN 'null_car'
       WHEN s.car_id IS NULL THEN 'unknown_car'
       WHEN NOT s.any_known_model THEN 'unknown_model'
       ELSE 'unknown_color' END AS reason
FROM readings r LEFT JOIN status s ON s.car_id = r.car_id
WHERE r.car_id IS NULL OR s.car_id IS NULL OR NOT s.any_full_match"""

ENRICH_KEEP_UNMATCHED_SQL = f"""WITH {READINGS_CTE}
SELECT c.color_id, c.model_id, r.car_id, r.event_id, r.event_time, r.speed, r.rpm, r.gear,
       c.driver_id, m.car_brand AS brand_name, m.car_model AS model_name, k.color_name,
       round(r.speed / 30) AS expected_gear
FROM readings r
LEFT JOIN cars c ON c.car_id = r.car_id
LEFT JOIN car_models m ON m.model_id = c.model_id
LEFT JOIN car_colors k ON k.color_id = c.color_id"""

_FLAGGED = f"WITH {ENRICHED_CTE}, f AS (SELECT *, overspeed OR gear_mismatch OR over_rev AS is_alert FROM flagged)"

ALERTS_PER_CAR_SQL = _FLAGGED + """
SELECT car_id, count(*) AS readings, count(*) FILTER (WHERE is_alert) AS alerts,
       count(*) FILTER (WHERE overspeed) AS overspeed, count(*) FILTER (WHERE gear_mismatch) AS gear_mismatch,
       count(*) FILTER (WHERE over_rev) AS over_rev, max(speed) AS max_speed
FROM f GROUP BY car_id"""

ALERTS_PER_DRIVER_SQL = _FLAGGED + """
SELECT driver_id, count(DISTINCT car_id) AS cars, count(*) AS readings,
       count(*) FILTER (WHERE is_alert) AS alerts,
       (count(*) FILTER (WHERE is_alert)) / count(*) AS alert_share
FROM f GROUP BY driver_id"""

ALERT_RATE_BY_MODEL_SQL = _FLAGGED + """
SELECT model_id, brand_name, model_name, count(DISTINCT car_id) AS cars, count(*) AS readings,
       count(*) FILTER (WHERE is_alert) AS alerts,
       (count(*) FILTER (WHERE is_alert)) / count(*) AS alert_share
FROM f GROUP BY model_id, brand_name, model_name"""

ALERT_RATE_BY_BRAND_SQL = _FLAGGED + """
SELECT lower(trim(brand_name)) AS brand_key, count(DISTINCT model_id) AS models,
       count(DISTINCT car_id) AS cars, count(*) AS readings,
       count(*) FILTER (WHERE is_alert) AS alerts,
       (count(*) FILTER (WHERE is_alert)) / count(*) AS alert_share
FROM f GROUP BY 1"""

ALERT_RATE_BY_COLOR_SQL = _FLAGGED + """
SELECT color_id, color_name, count(DISTINCT car_id) AS cars, count(*) AS readings,
       count(*) FILTER (WHERE is_alert) AS alerts,
       (count(*) FILTER (WHERE is_alert)) / count(*) AS alert_share
FROM f GROUP BY color_id, color_name"""

TOP_SPEEDING_CARS_SQL = _FLAGGED + """
, per_car AS (SELECT car_id, count(*) FILTER (WHERE overspeed) AS overspeed_count, max(speed) AS max_speed
              FROM f GROUP BY car_id)
SELECT CAST(row_number() OVER (ORDER BY overspeed_count DESC, car_id) AS INTEGER) AS rank,
       car_id, overspeed_count, max_speed
FROM per_car WHERE overspeed_count > 0
ORDER BY overspeed_count DESC, car_id LIMIT 10"""

DAILY_FLEET_SUMMARY_SQL = _FLAGGED + """
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS readings, count(DISTINCT car_id) AS active_cars,
       count(*) FILTER (WHERE is_alert) AS alerts, max(speed) AS max_speed
FROM f WHERE event_time IS NOT NULL GROUP BY 1"""

HOURLY_ALERT_PROFILE_SQL = _FLAGGED + """
SELECT CAST(hour(event_time) AS INTEGER) AS hour, count(*) AS readings,
       count(*) FILTER (WHERE is_alert) AS alerts,
       count(*) FILTER (WHERE overspeed) AS overspeed, count(*) FILTER (WHERE gear_mismatch) AS gear_mismatch,
       count(*) FILTER (WHERE over_rev) AS over_rev
FROM f WHERE event_time IS NOT NULL GROUP BY 1"""

GEAR_SPEED_MATRIX_SQL = f"WITH {ENRICHED_CTE} SELECT gear, " + ", ".join(
    f"count(*) FILTER (WHERE expected_gear = {k}) AS exp_{k}" for k in range(8)) + \
    ", count(*) FILTER (WHERE expected_gear IS NULL) AS exp_null FROM enriched GROUP BY gear"

SPEED_HISTOGRAM_BY_MODEL_SQL = f"""WITH {ENRICHED_CTE}
SELECT model_id, CAST(floor(speed / 10) * 10 AS INTEGER) AS bucket_low, count(*) AS readings
FROM enriched WHERE speed IS NOT NULL GROUP BY 1, 2"""

LEARN_SPEED_PER_GEAR_SQL = f"""WITH {ENRICHED_CTE},
rows AS (SELECT model_id, speed, gear FROM enriched WHERE speed IS NOT NULL AND gear IS NOT NULL),
scored AS (
  SELECT model_id, d, count(*) FILTER (WHERE round(speed / d) = gear) AS m, count(*) AS n
  FROM rows, range(20, 41) t(d) GROUP BY model_id, d
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY m DESC, d) AS rk FROM scored
)
SELECT model_id, CAST(d AS INTEGER) AS speed_per_gear, m / n AS match_share, n AS readings
FROM best WHERE rk = 1"""

RPM_ZSCORE_OUTLIERS_SQL = f"""WITH {ENRICHED_CTE},
rows AS (SELECT * FROM enriched WHERE gear IS NOT NULL AND rpm IS NOT NULL),
stats AS (SELECT gear, avg(rpm) AS rpm_mean, stddev_pop(rpm) AS rpm_std FROM rows GROUP BY gear)
SELECT r.event_id, r.car_id, r.event_time, r.gear, r.rpm, s.rpm_mean, s.rpm_std,
       (r.rpm - s.rpm_mean) / s.rpm_std AS zscore
FROM rows r JOIN stats s USING (gear)
WHERE s.rpm_std > 0 AND abs((r.rpm - s.rpm_mean) / s.rpm_std) > 3"""

QUARANTINE_BAD_MESSAGES_SQL = f"""WITH {READINGS_CTE},
joined AS (
  SELECT t.topic_partition, t.topic_offset, t.arrival_time, t.payload, t.j, r.*
  FROM typed t JOIN readings r USING (topic_partition, topic_offset)
)
SELECT topic_partition, topic_offset, arrival_time, payload,
  CASE WHEN payload IS NULL THEN 'null_payload'
       WHEN j IS NULL THEN 'not_object'
       WHEN json_type(j, '$.event_id') IS NULL OR json_type(j, '$.event_id') = 'NULL'
         OR json_type(j, '$.event_time') IS NULL OR json_type(j, '$.event_time') = 'NULL'
         OR json_type(j, '$.car_id') IS NULL OR json_type(j, '$.car_id') = 'NULL'
         OR json_type(j, '$.speed') IS NULL OR json_type(j, '$.speed') = 'NULL'
         OR json_type(j, '$.rpm') IS NULL OR json_type(j, '$.rpm') = 'NULL'
         OR json_type(j, '$.gear') IS NULL OR json_type(j, '$.gear') = 'NULL' THEN 'missing_field'
       ELSE 'bad_type' END AS reason
FROM joined
WHERE event_id IS NULL OR event_time IS NULL OR car_id IS NULL OR speed IS NULL OR rpm IS NULL OR gear IS NULL"""

VALIDATE_READING_RANGES_SQL = f"""WITH {READINGS_CTE},
v AS (
  SELECT *, coalesce(speed < 0 OR speed > 199, false) AS bad_speed,
            coalesce(rpm < 0 OR rpm > 7999, false) AS bad_rpm,
            coalesce(gear < 0 OR gear > 6, false) AS bad_gear
  FROM readings
)
SELECT topic_partition, topic_offset, event_id, car_id, speed, rpm, gear, bad_speed, bad_rpm, bad_gear
FROM v WHERE bad_speed OR bad_rpm OR bad_gear"""

_DELAY = "(epoch_us(arrival_time) - epoch_us(event_time)) / 1e6"

CLOCK_SKEW_READINGS_SQL = f"""WITH {READINGS_CTE}
SELECT topic_partition, topic_offset, car_id, event_id, event_time, arrival_time, {_DELAY} AS skew_seconds
FROM readings WHERE event_time IS NOT NULL AND ({_DELAY} < 0 OR {_DELAY} > 86400)"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {READINGS_CTE}
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS readings,
       count(*) FILTER (WHERE {_DELAY} > 900) AS late_readings, max({_DELAY}) AS max_delay_seconds
FROM readings WHERE event_time IS NOT NULL GROUP BY 1"""

TOPIC_PARTITION_STATS_SQL = f"""WITH {READINGS_CTE}
SELECT topic_partition, count(*) AS messages, min(topic_offset) AS min_offset, max(topic_offset) AS max_offset,
       min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival,
       count(*) FILTER (WHERE event_id IS NULL OR event_time IS NULL OR car_id IS NULL
                        OR speed IS NULL OR rpm IS NULL OR gear IS NULL) AS bad_messages
FROM readings GROUP BY topic_partition"""

DUPLICATE_EVENT_REPORT_SQL = f"""WITH {READINGS_CTE}
SELECT event_id, count(*) AS copies,
       count(DISTINCT (event_time, car_id, speed, rpm, gear)) AS distinct_readings,
       min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival
FROM readings WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2"""

_FIRST_DELIVERED = READINGS_CTE + """,
deduped AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_time, topic_partition, topic_offset) AS rk
    FROM readings WHERE event_id IS NOT NULL) WHERE rk = 1
  UNION ALL
  SELECT * FROM readings WHERE event_id IS NULL
)"""

DEDUP_READINGS_SQL = f"WITH {_FIRST_DELIVERED} SELECT * FROM deduped"

HEAVY_HITTER_CARS_SQL = f"""WITH {READINGS_CTE},
per_car AS (SELECT car_id, count(*) AS approx_readings FROM readings WHERE car_id IS NOT NULL GROUP BY car_id)
SELECT car_id, approx_readings FROM per_car
WHERE approx_readings >= 0.01 * (SELECT sum(approx_readings) FROM per_car)"""

_BUCKET = "time_bucket(INTERVAL 15 MINUTE, event_time)"

WINDOW_ALERTS_BY_COLOR_SQL = f"""WITH {ENRICHED_CTE}
SELECT {_BUCKET} AS window_start, {_BUCKET} + INTERVAL 15 MINUTE AS window_end,
       lower(color_name) AS color_key, count(*) AS num_of_rows
FROM alerts WHERE event_time IS NOT NULL GROUP BY 1, 2, 3"""

WINDOW_ALERT_SHARE_SQL = _FLAGGED + f"""
SELECT {_BUCKET} AS window_start, {_BUCKET} + INTERVAL 15 MINUTE AS window_end, count(*) AS readings,
       count(*) FILTER (WHERE is_alert) AS alerts, (count(*) FILTER (WHERE is_alert)) / count(*) AS alert_share
FROM f WHERE event_time IS NOT NULL GROUP BY 1, 2"""

ALERT_RULE_MIX_PER_WINDOW_SQL = _FLAGGED + f"""
SELECT {_BUCKET} AS window_start, {_BUCKET} + INTERVAL 15 MINUTE AS window_end, count(*) AS alerts,
       count(*) FILTER (WHERE overspeed) AS overspeed, count(*) FILTER (WHERE gear_mismatch) AS gear_mismatch,
       count(*) FILTER (WHERE over_rev) AS over_rev,
       count(*) FILTER (WHERE CAST(overspeed AS INT) + CAST(gear_mismatch AS INT) + CAST(over_rev AS INT) >= 2) AS multi_rule
FROM f WHERE is_alert AND event_time IS NOT NULL GROUP BY 1, 2"""

DISTINCT_CARS_PER_WINDOW_SQL = f"""WITH {ENRICHED_CTE}
SELECT {_BUCKET} AS window_start, {_BUCKET} + INTERVAL 15 MINUTE AS window_end, count(*) AS readings,
       count(DISTINCT car_id) AS distinct_cars
FROM enriched WHERE event_time IS NOT NULL GROUP BY 1, 2"""

TOP_ALERT_WINDOWS_SQL = f"""WITH {ENRICHED_CTE}, s AS ({_summary("alerts", _BUCKET)})
SELECT CAST(row_number() OVER (ORDER BY num_of_rows DESC, window_start) AS INTEGER) AS rank,
       window_start, window_end, num_of_rows, maximum_speed
FROM s ORDER BY num_of_rows DESC, window_start LIMIT 20"""

SUMMARY_OF_FIRST_DELIVERIES_SQL = "WITH " + _FIRST_DELIVERED + """,
e AS (
  SELECT r.*, c.driver_id, k.color_name, round(r.speed / 30) AS expected_gear
  FROM deduped r JOIN cars c ON c.car_id = r.car_id
  JOIN car_models m ON m.model_id = c.model_id
  JOIN car_colors k ON k.color_id = c.color_id
),
alerts AS (SELECT * FROM e WHERE speed > 120 OR expected_gear <> gear OR rpm > 6000)
""" + _summary("alerts", _BUCKET)

READING_GAPS_SQL = f"""WITH {READINGS_CTE},
t AS (SELECT DISTINCT car_id, event_time FROM readings WHERE car_id IS NOT NULL AND event_time IS NOT NULL),
p AS (SELECT car_id, lag(event_time) OVER (PARTITION BY car_id ORDER BY event_time) AS gap_start,
             event_time AS gap_end FROM t)
SELECT car_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 600000000"""

TRIP_SESSIONS_SQL = f"""WITH {READINGS_CTE},
t AS (SELECT car_id, event_time, speed,
             lag(event_time) OVER (PARTITION BY car_id ORDER BY event_time) AS prev
      FROM readings WHERE car_id IS NOT NULL AND event_time IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) >= 600000000
                         THEN 1 ELSE 0 END) OVER (PARTITION BY car_id ORDER BY event_time
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip
      FROM t)
SELECT car_id, min(event_time) AS trip_start, max(event_time) AS trip_end, count(*) AS readings,
       max(speed) AS max_speed, avg(speed) AS avg_speed
FROM s GROUP BY car_id, trip"""

ALERT_STREAKS_SQL = _FLAGGED + """,
o AS (SELECT car_id, event_time, is_alert,
             row_number() OVER (PARTITION BY car_id ORDER BY event_time, topic_partition, topic_offset, event_id) AS rn
      FROM f WHERE event_time IS NOT NULL),
g AS (SELECT *, rn - row_number() OVER (PARTITION BY car_id, is_alert ORDER BY rn) AS grp FROM o)
SELECT car_id, min(event_time) AS streak_start, max(event_time) AS streak_end, count(*) AS length
FROM g WHERE is_alert GROUP BY car_id, grp HAVING count(*) >= 3"""

ROLLING_CAR_SPEED_AVERAGE_SQL = f"""WITH {ENRICHED_CTE},
r AS (SELECT car_id, event_id, event_time, speed FROM enriched WHERE event_time IS NOT NULL)
SELECT a.car_id, a.event_id, a.event_time, a.speed,
       (SELECT count(*) FROM r b WHERE b.car_id = a.car_id AND b.event_time BETWEEN a.event_time - INTERVAL 5 MINUTE AND a.event_time) AS readings_5m,
       (SELECT avg(speed) FROM r b WHERE b.car_id = a.car_id AND b.event_time BETWEEN a.event_time - INTERVAL 5 MINUTE AND a.event_time) AS avg_speed_5m
FROM r a"""

FLEET_COMPOSITION_ROLLUP_SQL = """
WITH named AS (SELECT c.car_id, m.car_brand, m.car_model FROM cars c LEFT JOIN car_models m ON m.model_id = c.model_id)
SELECT 'model' AS level, car_brand, car_model, count(DISTINCT car_id) AS cars FROM named GROUP BY car_brand, car_model
UNION ALL
SELECT 'brand', car_brand, NULL, count(DISTINCT car_id) FROM named GROUP BY car_brand
UNION ALL
SELECT 'all', NULL, NULL, count(DISTINCT car_id) FROM named"""

SILENT_CARS_SQL = f"""WITH {READINGS_CTE}
SELECT DISTINCT car_id FROM cars
WHERE car_id NOT IN (SELECT car_id FROM readings WHERE car_id IS NOT NULL)"""

CAR_ACTIVITY_SPAN_SQL = f"""WITH {READINGS_CTE}
SELECT car_id, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       count(*) AS readings, count(DISTINCT CAST(event_time AS DATE)) AS active_days
FROM readings WHERE car_id IS NOT NULL AND event_time IS NOT NULL GROUP BY car_id"""

# Generated readings for the check parameters: 60 ticks, seed 42, start 2024-03-04 00:00:00 UTC.
_DRAW = "CAST(CAST(concat('0x', substr(md5('42:{field}:' || key), 1, 15)) AS BIGINT) % {width} AS INTEGER)"

GENERATED_READINGS_SQL = f"""
WITH c AS (SELECT DISTINCT car_id FROM cars WHERE car_id IS NOT NULL),
k AS (SELECT car_id, t, CAST(car_id AS VARCHAR) || ':' || CAST(t AS VARCHAR) AS key
      FROM c, range(60) r(t)),
h AS (SELECT *, md5('42:event_id:' || key) AS d FROM k)
SELECT substr(d, 1, 8) || '-' || substr(d, 9, 4) || '-' || substr(d, 13, 4) || '-' || substr(d, 17, 4)
         || '-' || substr(d, 21, 12) AS event_id,
       TIMESTAMP '2024-03-04 00:00:00' + t * INTERVAL 1 SECOND AS event_time,
       car_id,
       {_DRAW.format(field='speed', width=200)} AS speed,
       {_DRAW.format(field='rpm', width=8000)} AS rpm,
       {_DRAW.format(field='gear', width=7)} AS gear
FROM h"""

REPLAYED_ENRICHED_SQL = (f"WITH {ENRICHED_CTE} SELECT {ENRICHED_COLUMNS} FROM enriched "
                         "WHERE topic_offset >= 1000")

CAR_MODELS_SQL = "SELECT model_id, car_brand, car_model FROM car_models"
CAR_COLORS_SQL = "SELECT color_id, color_name FROM car_colors"

LIVE_CAR_STATUS_SQL = f"""WITH {READINGS_CTE},
r AS (SELECT * FROM readings WHERE car_id IS NOT NULL AND event_time IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY event_time DESC, arrival_time DESC,
                                topic_partition DESC, topic_offset DESC) AS rk,
         count(*) OVER (PARTITION BY car_id) AS readings_seen
  FROM r)
SELECT car_id, event_id, event_time, speed, rpm, gear, arrival_time, readings_seen
FROM ranked WHERE rk = 1"""

LANDED_READINGS_SQL = f"""WITH {READINGS_CTE}
SELECT *, CAST(event_time AS DATE) AS event_date FROM readings
WHERE event_id IS NOT NULL AND event_time IS NOT NULL AND car_id IS NOT NULL"""

# A generated fleet as large as the stored one (seed 42).
_CAR_DRAW = "CAST(concat('0x', substr(md5('42:{field}:' || CAST(id AS VARCHAR)), 1, 15)) AS BIGINT) % {width}"

GENERATED_CARS_SQL = f"""
WITH ids AS (SELECT row_number() OVER () - 1 AS id
             FROM (SELECT DISTINCT car_id FROM cars WHERE car_id IS NOT NULL))
SELECT 1000000 + id AS car_id,
       100000000 + {_CAR_DRAW.format(field='driver_id', width=900000000)} AS driver_id,
       1 + {_CAR_DRAW.format(field='model_id', width=7)} AS model_id,
       1 + {_CAR_DRAW.format(field='color_id', width=7)} AS color_id
FROM ids"""

SENDER_QUALITY_REPORT_SQL = f"""WITH {READINGS_CTE},
r AS (
  SELECT car_id,
    (event_id IS NULL OR event_time IS NULL OR speed IS NULL OR rpm IS NULL OR gear IS NULL) AS incomplete,
    coalesce(speed < 0 OR speed > 199, false) OR coalesce(rpm < 0 OR rpm > 7999, false)
      OR coalesce(gear < 0 OR gear > 6, false) AS out_of_range,
    coalesce({_DELAY} < 0 OR {_DELAY} > 86400, false) AS skewed,
    coalesce({_DELAY} > 900, false) AS late
  FROM readings WHERE car_id IS NOT NULL
)
SELECT car_id, car_id IN (SELECT car_id FROM cars WHERE car_id IS NOT NULL) AS known_car,
       count(*) AS messages, count(*) FILTER (WHERE incomplete) AS incomplete,
       count(*) FILTER (WHERE out_of_range) AS out_of_range, count(*) FILTER (WHERE skewed) AS clock_skewed,
       count(*) FILTER (WHERE late) AS late,
       (count(*) FILTER (WHERE incomplete OR out_of_range OR skewed)) / count(*) AS suspect_share
FROM r GROUP BY car_id"""

FLEET_VERSION_CHANGES_SQL = """WITH entries AS (
  SELECT DISTINCT false AS new, car_id, driver_id, model_id, color_id FROM cars
  UNION ALL SELECT DISTINCT true, car_id, driver_id, model_id, color_id FROM cars_next
),
sets AS (
  SELECT car_id, bool_and(new) AS added, bool_and(NOT new) AS removed,
    list_sort(list(DISTINCT {'d': driver_id, 'm': model_id, 'c': color_id}) FILTER (WHERE NOT new))::VARCHAR AS old_all,
    list_sort(list(DISTINCT {'d': driver_id, 'm': model_id, 'c': color_id}) FILTER (WHERE new))::VARCHAR AS new_all,
    list_sort(list(DISTINCT {'v': driver_id}) FILTER (WHERE NOT new))::VARCHAR AS old_driver,
    list_sort(list(DISTINCT {'v': driver_id}) FILTER (WHERE new))::VARCHAR AS new_driver,
    list_sort(list(DISTINCT {'v': model_id}) FILTER (WHERE NOT new))::VARCHAR AS old_model,
    list_sort(list(DISTINCT {'v': model_id}) FILTER (WHERE new))::VARCHAR AS new_model,
    list_sort(list(DISTINCT {'v': color_id}) FILTER (WHERE NOT new))::VARCHAR AS old_color,
    list_sort(list(DISTINCT {'v': color_id}) FILTER (WHERE new))::VARCHAR AS new_color
  FROM entries GROUP BY car_id
)
SELECT car_id, CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'changed' END AS change,
       old_driver IS DISTINCT FROM new_driver AS driver_changed, old_model IS DISTINCT FROM new_model AS model_changed,
       old_color IS DISTINCT FROM new_color AS color_changed
FROM sets WHERE old_all IS DISTINCT FROM new_all"""

MESSAGE_FLOW_AUDIT_SQL = f"""WITH {ENRICHED_CTE},
rows_of AS (
  SELECT topic_partition, topic_offset, arrival_time, count(*) AS n,
         bool_or(overspeed OR gear_mismatch OR over_rev) AS alert
  FROM flagged GROUP BY ALL
),
fates AS (
  SELECT r.arrival_time::DATE AS arrival_date,
    CASE WHEN coalesce(event_id, event_time::VARCHAR, car_id::VARCHAR, speed::VARCHAR, rpm::VARCHAR, gear::VARCHAR) IS NULL
           THEN 'unreadable'
         WHEN e.n IS NULL THEN 'unmatched' WHEN NOT e.alert THEN 'normal'
         WHEN event_time IS NULL THEN 'untimed' ELSE 'counted' END AS fate
  FROM readings r LEFT JOIN rows_of e USING (topic_partition, topic_offset, arrival_time)
)
SELECT arrival_date, count(*) AS messages, count(*) FILTER (WHERE fate = 'unreadable') AS unreadable,
       count(*) FILTER (WHERE fate = 'unmatched') AS unmatched, count(*) FILTER (WHERE fate = 'normal') AS normal,
       count(*) FILTER (WHERE fate = 'untimed') AS untimed_alerts, count(*) FILTER (WHERE fate = 'counted') AS counted_alerts
FROM fates GROUP BY 1"""

ALERT_THRESHOLD_SWEEP_SQL = f"""WITH {ENRICHED_CTE}
SELECT s.max_speed::INTEGER AS max_speed, r.max_rpm::INTEGER AS max_rpm,
       count(*) FILTER (WHERE e.car_id IS NOT NULL AND (speed > s.max_speed OR rpm > r.max_rpm OR expected_gear <> gear)) AS alerts,
       count(*) FILTER (WHERE e.car_id IS NOT NULL AND (speed > s.max_speed OR rpm > r.max_rpm OR expected_gear <> gear))
         / nullif(count(e.car_id), 0) AS alert_share
FROM range(100, 161, 10) s(max_speed), range(5000, 7501, 500) r(max_rpm) LEFT JOIN enriched e ON true
GROUP BY 1, 2"""

NOTIFIED_CTE = ENRICHED_CTE + """,
timed AS MATERIALIZED (SELECT car_id, event_time, speed FROM alerts WHERE event_time IS NOT NULL),
moments AS MATERIALIZED (SELECT DISTINCT car_id, event_time FROM timed),
picks AS (
  SELECT car_id, min(event_time) AS notified_at FROM moments GROUP BY car_id
  UNION ALL
  SELECT p.car_id, min(m.event_time) FROM picks p JOIN moments m
    ON m.car_id = p.car_id AND m.event_time >= p.notified_at + INTERVAL 15 MINUTE
  GROUP BY p.car_id
)"""

ALERT_NOTIFICATIONS_SQL = f"""WITH RECURSIVE {NOTIFIED_CTE}
SELECT p.car_id, p.notified_at, count(*) AS alerts, max(speed) AS max_speed
FROM picks p JOIN timed t ON t.car_id = p.car_id AND t.event_time >= p.notified_at
  AND t.event_time < p.notified_at + INTERVAL 15 MINUTE
GROUP BY 1, 2"""

NOTIFICATION_CONTEXT_SQL = f"""WITH RECURSIVE {NOTIFIED_CTE}
SELECT p.car_id, p.notified_at, f.driver_id, f.event_id, f.event_time,
       (epoch_us(f.event_time) - epoch_us(p.notified_at)) / 1e6 AS seconds_after,
       f.speed, f.rpm, f.gear, f.expected_gear, overspeed OR gear_mismatch OR over_rev AS is_alert
FROM picks p JOIN flagged f ON f.car_id = p.car_id
  AND f.event_time BETWEEN p.notified_at - INTERVAL 2 MINUTE AND p.notified_at + INTERVAL 2 MINUTE"""

ENRICHED_WITHOUT_FORMER_DRIVERS_SQL = f"""WITH {ENRICHED_CTE}
SELECT {ENRICHED_COLUMNS.replace('driver_id', 'CASE WHEN driver_id IN (SELECT driver_id FROM cars_next) THEN driver_id END AS driver_id')}
FROM enriched"""

BACKFILLED_READINGS_SQL = f"""WITH {ENRICHED_CTE}
SELECT c.color_id, c.model_id, r.car_id, r.event_id, r.event_time, r.speed, r.rpm, r.gear, c.driver_id,
       m.car_brand AS brand_name, m.car_model AS model_name, k.color_name, round(r.speed / 30) AS expected_gear
FROM readings r JOIN cars_next c ON c.car_id = r.car_id
JOIN car_models m ON m.model_id = c.model_id JOIN car_colors k ON k.color_id = c.color_id
WHERE r.car_id NOT IN (SELECT car_id FROM enriched)"""

DAILY_CAR_MILEAGE_SQL = f"""WITH {READINGS_CTE},
firsts AS (
  SELECT * FROM readings
  QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY arrival_time, topic_partition, topic_offset) = 1
),
moments AS (
  SELECT car_id, event_time, count(*) AS readings, avg(speed) AS speed FROM firsts
  WHERE car_id IS NOT NULL AND event_time IS NOT NULL AND speed BETWEEN 0 AND 199 GROUP BY 1, 2
),
steps AS (
  SELECT *, lead(speed) OVER w AS next_speed, epoch_us(lead(event_time) OVER w) - epoch_us(event_time) AS away
  FROM moments WINDOW w AS (PARTITION BY car_id ORDER BY event_time)
)
SELECT car_id, event_time::DATE AS drive_date, sum(readings) AS readings,
       coalesce(sum((speed + next_speed) / 2 * away / 3.6e9) FILTER (WHERE away < 600000000), 0) AS distance_km
FROM steps GROUP BY 1, 2"""
