"""Reference SQL (DuckDB) for queries whose result SQL can state.

The tables are registered as views under their names. The SQL is an independent
statement of each query's result, used by the tests to check the Spark plans; it is
not used by the library itself. Rounding is half to even (``round_even``) as in the
Spark plans; integer outputs are cast to BIGINT.
"""

PREPARED_FLIGHTS_CTE = """
coerced AS (
  SELECT site_id, dataset, flight_id, scheduled_time,
         greatest(coalesce(pax_count, 0), 0)::BIGINT AS pax_count,
         greatest(coalesce(delay_min, 0), 0)::BIGINT AS delay_min,
         greatest(coalesce(checkin_desks, 1), 1)::BIGINT AS checkin_desks,
         scheduled_time + to_minutes(greatest(coalesce(delay_min, 0), 0)::BIGINT) AS effective_time,
         source_file, row_no, loaded_at
  FROM flights WHERE flight_id IS NOT NULL AND scheduled_time IS NOT NULL),
prepared AS (
  SELECT * EXCLUDE (rn, row_no, loaded_at) FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, dataset, flight_id, scheduled_time
                                 ORDER BY loaded_at, source_file, row_no) AS rn FROM coerced) WHERE rn = 1)"""

SPREAD_CTE = PREPARED_FLIGHTS_CTE + """,
shapes(zone, offset_min, sigma_s, tail_s, arr) AS (VALUES
  ('checkin', -120, 1800.0, 4500.0, false),
  ('arrivals', 20, 720.0, 1800.0, true),
  ('departures_gate', -45, 900.0, 1800.0, false)),
centred AS (
  SELECT p.*, s.zone, s.sigma_s,
         epoch(p.scheduled_time)::BIGINT + s.offset_min * 60 AS mu, s.tail_s
  FROM prepared p JOIN shapes s ON suffix(p.flight_id, '_ARR') = s.arr),
windows AS (
  SELECT c.*, unnest(range((floor((mu - tail_s) / 1800) * 1800)::BIGINT,
                           (floor((mu + tail_s) / 1800) * 1800)::BIGINT + 1800, 1800)) AS w
  FROM centred c),
weighted AS (
  SELECT *, exp(-0.5 * (((w + 900.0 - mu) / sigma_s) * ((w + 900.0 - mu) / sigma_s))) AS weight
  FROM windows),
fragments AS (
  SELECT site_id, dataset, zone, flight_id, scheduled_time, make_timestamp(w * 1000000) AS window_start,
         round_even(pax_count * (weight / sum(weight) OVER (PARTITION BY site_id, dataset, zone, flight_id,
                                                            scheduled_time)), 0)::BIGINT AS share,
         delay_min, checkin_desks
  FROM weighted),
kept AS (SELECT * FROM fragments WHERE share >= 1)"""

DEMAND_CTE = SPREAD_CTE + """,
demand AS (
  SELECT site_id, dataset, zone, window_start, sum(share)::BIGINT AS total_pax, count(*)::BIGINT AS num_flights,
         avg(delay_min)::DOUBLE AS avg_delay, max(delay_min)::DOUBLE AS max_delay,
         max(CASE WHEN zone = 'checkin' THEN checkin_desks END)::BIGINT AS checkin_desks
  FROM kept GROUP BY site_id, dataset, zone, window_start)"""

POLICY_CTE = """
policy AS (SELECT DISTINCT ON (site_id, zone) * FROM zone_policy ORDER BY site_id, zone)"""

FORECAST_CTE = DEMAND_CTE + "," + POLICY_CTE + """,
modelled AS (
  SELECT site_id, zone, window_start, total_pax AS predicted_load, NULL::BIGINT AS upstream_load
  FROM demand WHERE dataset = 'schedule'),
security AS (
  SELECT m.site_id, 'security' AS zone, m.window_start + to_minutes(p.offset_min) AS window_start,
         round_even(m.predicted_load * p.flow_factor, 0)::BIGINT AS predicted_load, m.predicted_load AS upstream_load
  FROM modelled m JOIN policy p ON p.site_id = m.site_id AND p.zone = 'security' WHERE m.zone = 'checkin'),
gate AS (
  SELECT s.site_id, 'gate' AS zone, s.window_start + to_minutes(p.offset_min) AS window_start,
         round_even(s.predicted_load * p.flow_factor, 0)::BIGINT AS predicted_load, s.predicted_load AS upstream_load
  FROM security s JOIN policy p ON p.site_id = s.site_id AND p.zone = 'gate'),
forecast AS (SELECT * FROM modelled UNION ALL SELECT * FROM security UNION ALL SELECT * FROM gate),
tier_pick AS (
  SELECT f.site_id, f.zone, f.window_start, f.predicted_load, p.baseline,
         list_sort(list_filter(p.tiers, lambda t: t.threshold <= f.predicted_load),
                   'DESC') AS reached
  FROM forecast f JOIN policy p ON p.site_id = f.site_id AND p.zone = f.zone),
required AS (
  SELECT site_id, zone, window_start, predicted_load,
         coalesce(reached[1].units, baseline)::BIGINT AS units, coalesce(reached[1].level, 0)::BIGINT AS level
  FROM tier_pick)"""

STAFFING_CTE = """
alert_side AS (
  SELECT alert_id, site_id, coalesce(zone, 'checkin') AS zone, units_to_open, acknowledged_at FROM issued_alerts),
events AS (
  SELECT site_id, zone, action_ts AS ts, 1 AS log, seq, '' AS aid, greatest(units, 0)::BIGINT AS value
  FROM alert_actions WHERE action = 'set_staffing' AND units IS NOT NULL
  UNION ALL
  SELECT s.site_id, s.zone, a.action_ts, 1, a.seq, a.alert_id, s.units_to_open
  FROM alert_actions a JOIN alert_side s USING (alert_id) WHERE a.action = 'acknowledge'
  UNION ALL
  SELECT site_id, zone, acknowledged_at, 0, -1, alert_id, units_to_open FROM alert_side WHERE acknowledged_at IS NOT NULL),
latest AS (
  SELECT site_id, zone, value, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, zone ORDER BY ts DESC, log DESC, seq DESC, aid DESC) AS rn
    FROM events) WHERE rn = 1),
staffing AS (
  SELECT p.site_id, p.zone, coalesce(l.value, p.baseline)::BIGINT AS units_open, l.ts AS last_change
  FROM policy p LEFT JOIN latest l ON l.site_id = p.site_id AND l.zone = p.zone)"""

ALERTS_CTE = FORECAST_CTE + "," + STAFFING_CTE + """,
stepped AS (
  SELECT r.*, coalesce(lag(r.units) OVER (PARTITION BY r.site_id, r.zone ORDER BY r.window_start), s.units_open)
         AS units_current
  FROM required r LEFT JOIN staffing s ON s.site_id = r.site_id AND s.zone = r.zone),
alerts AS (
  SELECT s.site_id, s.zone,
         CASE WHEN s.zone = 'arrivals' THEN s.window_start - to_minutes(coalesce(p.lead_min, 0))
              ELSE s.window_start END AS window_start,
         s.window_start AS load_window,
         s.zone || CASE WHEN s.units > s.units_current THEN '_open' ELSE '_close' END AS type,
         s.predicted_load, s.units_current::BIGINT AS units_current, s.units AS units_to_open,
         greatest(s.units - s.units_current, 0)::BIGINT AS units_to_add,
         greatest(s.units_current - s.units, 0)::BIGINT AS units_to_close,
         strftime(s.window_start, '%H:%M') || ' load ' || s.predicted_load || ': ' ||
           CASE WHEN s.units > s.units_current
                THEN CASE WHEN s.zone IN ('checkin', 'security') THEN 'open' ELSE 'deploy' END
                ELSE CASE WHEN s.zone IN ('checkin', 'security') THEN 'close' ELSE 'release' END END || ' ' ||
           abs(s.units - s.units_current) || ' ' ||
           CASE s.zone WHEN 'checkin' THEN 'desk' WHEN 'security' THEN 'lane' WHEN 'arrivals' THEN 'staff'
                ELSE 'agent' END || '(s), ' || s.units_current || ' -> ' || s.units AS message
  FROM stepped s JOIN policy p ON p.site_id = s.site_id AND p.zone = s.zone
  WHERE s.units <> s.units_current)"""

ALERT_COLUMNS = ("site_id, zone, window_start, type, predicted_load, units_current, units_to_open, "
                 "units_to_add, units_to_close")

FOLD_CTE = """
ordered AS (SELECT *, row_number() OVER (PARTITION BY alert_id, action IN ('acknowledge', 'resolve'), action
                                         ORDER BY action_ts DESC, seq DESC) AS rn_action,
                      row_number() OVER (PARTITION BY alert_id, action IN ('acknowledge', 'resolve')
                                         ORDER BY action_ts DESC, seq DESC) AS rn_status
            FROM alert_actions WHERE alert_id IS NOT NULL),
last_ack AS (SELECT alert_id, coalesce(employee, 'employee') AS by, action_ts AS at FROM ordered
             WHERE action = 'acknowledge' AND rn_action = 1),
last_status AS (SELECT alert_id, action FROM ordered WHERE action IN ('acknowledge', 'resolve') AND rn_status = 1),
last_note AS (SELECT alert_id, regexp_replace(note, '^\\s+|\\s+$', '', 'g') AS note FROM ordered
              WHERE action = 'note' AND rn_action = 1),
current_alerts AS (
  SELECT i.alert_id, i.site_id, i.zone, i.type, i.window_start, i.units_to_open, i.units_to_add, i.units_to_close,
         CASE s.action WHEN 'acknowledge' THEN 'ACKNOWLEDGED' WHEN 'resolve' THEN 'RESOLVED' ELSE i.status END
           AS status,
         CASE WHEN a.alert_id IS NOT NULL THEN a.by ELSE i.acknowledged_by END AS acknowledged_by,
         CASE WHEN a.alert_id IS NOT NULL THEN a.at ELSE i.acknowledged_at END AS acknowledged_at,
         CASE WHEN n.alert_id IS NOT NULL THEN n.note ELSE i.note END AS note,
         i.created_at, i.predicted_load
  FROM issued_alerts i LEFT JOIN last_ack a USING (alert_id) LEFT JOIN last_status s USING (alert_id)
       LEFT JOIN last_note n USING (alert_id))"""

INTEGER_TEXT = "'^-?[0-9]+$'"

READINGS_CTE = """
parsed AS (
  SELECT msg_id, site_id, received_at, body, try_cast(body AS JSON) AS j FROM sensor_payloads),
typed AS (
  SELECT *, json_type(j) AS jt, json_type(j, '$.device_eui') AS dt,
         json_type(j, '$.zone') AS zt, json_extract_string(j, '$.zone') AS zone_text,
         json_extract_string(j, '$.device_eui') AS device_eui,
         json_type(j, '$.people_count_in') AS t1, json_extract_string(j, '$.people_count_in') AS v1,
         json_type(j, '$.people_count_out') AS t2, json_extract_string(j, '$.people_count_out') AS v2,
         json_type(j, '$.line1_in') AS t3, json_extract_string(j, '$.line1_in') AS v3,
         json_type(j, '$.line1_out') AS t4, json_extract_string(j, '$.line1_out') AS v4,
         json_type(j, '$.timestamp') AS t5, json_extract_string(j, '$.timestamp') AS v5
  FROM parsed),
checked AS (
  SELECT *,
    CASE WHEN j IS NULL THEN 'not_json' WHEN jt <> 'OBJECT' THEN 'not_object'
         WHEN dt IS DISTINCT FROM 'VARCHAR' THEN 'no_device_eui'
         WHEN (t1 IS NOT NULL AND NOT (t1 IN ('UBIGINT', 'BIGINT') OR (t1 = 'VARCHAR' AND regexp_matches(v1, """ + INTEGER_TEXT + """))))
           OR (t2 IS NOT NULL AND NOT (t2 IN ('UBIGINT', 'BIGINT') OR (t2 = 'VARCHAR' AND regexp_matches(v2, """ + INTEGER_TEXT + """))))
           OR (t3 IS NOT NULL AND t3 <> 'NULL' AND NOT (t3 IN ('UBIGINT', 'BIGINT') OR (t3 = 'VARCHAR' AND regexp_matches(v3, """ + INTEGER_TEXT + """))))
           OR (t4 IS NOT NULL AND t4 <> 'NULL' AND NOT (t4 IN ('UBIGINT', 'BIGINT') OR (t4 = 'VARCHAR' AND regexp_matches(v4, """ + INTEGER_TEXT + """))))
           THEN 'bad_count'
         WHEN t5 IS NOT NULL AND t5 <> 'NULL' AND NOT (t5 IN ('UBIGINT', 'BIGINT') OR (t5 = 'VARCHAR' AND regexp_matches(v5, """ + INTEGER_TEXT + """)))
           THEN 'bad_timestamp'
         WHEN zt IS NOT NULL AND zt <> 'VARCHAR' THEN 'bad_zone' END AS reject_reason
  FROM typed),
decoded AS (
  SELECT c.msg_id, c.site_id, c.device_eui, coalesce(c.zone_text, 'checkin') AS zone,
    CASE WHEN v5 IS NULL OR v5::BIGINT = 0 THEN c.received_at
         WHEN v5::BIGINT > 1000000000000 THEN make_timestamptz(v5::BIGINT * 1000)
         ELSE make_timestamptz(v5::BIGINT * 1000000) END AS ts,
    coalesce(nullif(coalesce(v1::BIGINT, 0), 0), nullif(v3::BIGINT, 0), 0)::BIGINT AS count_in,
    coalesce(nullif(coalesce(v2::BIGINT, 0), 0), nullif(v4::BIGINT, 0), 0)::BIGINT AS count_out
  FROM checked c WHERE reject_reason IS NULL),
readings AS (
  SELECT d.*, timezone(coalesce(s.tz, 'UTC'), d.ts) AS local_ts,
         time_bucket(INTERVAL 30 MINUTE, timezone(coalesce(s.tz, 'UTC'), d.ts)) AS window_start
  FROM decoded d LEFT JOIN sites s USING (site_id))"""

# --- per-query statements ---------------------------------------------------------

COERCE_MEASURES_SQL = "WITH " + PREPARED_FLIGHTS_CTE + """
SELECT site_id, dataset, flight_id, scheduled_time, pax_count, delay_min, checkin_desks, effective_time,
       source_file, row_no, loaded_at FROM coerced"""

DEDUP_FLIGHTS_SQL = "WITH " + PREPARED_FLIGHTS_CTE + " SELECT * FROM prepared"

DATASET_PROFILE_SQL = "WITH " + PREPARED_FLIGHTS_CTE + """
SELECT site_id, dataset, count(*)::BIGINT AS flights, min(scheduled_time) AS first_time,
       max(scheduled_time) AS last_time FROM prepared GROUP BY ALL"""

SPREAD_CHECKIN_SQL = "WITH " + SPREAD_CTE + """
SELECT site_id, dataset, flight_id, scheduled_time, window_start, share, delay_min, checkin_desks
FROM kept WHERE zone = 'checkin'"""

SPREAD_ARRIVALS_SQL = "WITH " + SPREAD_CTE + """
SELECT site_id, dataset, flight_id, scheduled_time, window_start, share, delay_min FROM kept WHERE zone = 'arrivals'"""

SPREAD_BOARDING_SQL = "WITH " + SPREAD_CTE + """
SELECT site_id, dataset, flight_id, scheduled_time, window_start, share, delay_min
FROM kept WHERE zone = 'departures_gate'"""

WINDOW_DEMAND_SQL = "WITH " + DEMAND_CTE + " SELECT * FROM demand"

CONGESTION_DELAY_SQL = "WITH " + DEMAND_CTE + """,
ex AS (SELECT site_id, dataset, window_start,
              greatest(total_pax - 50 * checkin_desks, 0)::DOUBLE AS excess FROM demand WHERE zone = 'checkin'),
folded AS (SELECT *, list_reduce(list_prepend(0.0::DOUBLE, coalesce(list(excess) OVER (
                        PARTITION BY site_id, dataset ORDER BY window_start
                        ROWS BETWEEN 64 PRECEDING AND 1 PRECEDING), [])), lambda acc, x: 0.5 * acc + 0.5 * x) AS ema
           FROM ex)
SELECT site_id, dataset, window_start, ema, least(60.0, round_even(0.3 * ema * 10, 0) / 10) AS congestion_delay
FROM folded"""

SECURITY_FORECAST_SQL = "WITH " + FORECAST_CTE + " SELECT * FROM security"

GATE_FORECAST_SQL = "WITH " + FORECAST_CTE + " SELECT * FROM gate"

REQUIRED_STAFF_SQL = "WITH " + FORECAST_CTE + " SELECT * FROM required"

CURRENT_STAFFING_SQL = "WITH " + POLICY_CTE + "," + STAFFING_CTE + " SELECT * FROM staffing"


def _zone_alerts_sql(zone: str) -> str:
    cols = ALERT_COLUMNS.replace("window_start,", "window_start, load_window,") if zone == "arrivals" \
        else ALERT_COLUMNS
    cols += ", message"
    return "WITH " + ALERTS_CTE + f" SELECT {cols} FROM alerts WHERE zone = '{zone}'"


CHECKIN_ALERTS_SQL = _zone_alerts_sql("checkin")
SECURITY_ALERTS_SQL = _zone_alerts_sql("security")
GATE_ALERTS_SQL = _zone_alerts_sql("gate")
ARRIVALS_ALERTS_SQL = _zone_alerts_sql("arrivals")
BOARDING_ALERTS_SQL = _zone_alerts_sql("departures_gate")
FIVE_ZONE_ALERTS_SQL = "WITH " + ALERTS_CTE + f" SELECT {ALERT_COLUMNS} FROM alerts"

FORECAST_KPIS_SQL = "WITH " + FORECAST_CTE + """
SELECT site_id, zone, count(*)::BIGINT AS windows, sum(predicted_load)::BIGINT AS total_load,
       max(predicted_load) AS peak_load, arg_min(window_start, (-predicted_load, window_start)) AS peak_window
FROM required GROUP BY ALL"""

BUSIEST_WINDOWS_SQL = "WITH " + FORECAST_CTE + """
SELECT site_id, zone, rank, window_start, predicted_load FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id, zone ORDER BY predicted_load DESC, window_start)::BIGINT AS rank
  FROM required) WHERE rank <= 3"""

RISK_WINDOWS_SQL = "WITH " + DEMAND_CTE + """
SELECT site_id, window_start, total_pax AS predicted_load, strftime(window_start, '%H:%M') AS label
FROM demand WHERE dataset = 'schedule' AND zone = 'checkin' AND total_pax >= 500"""

LOAD_BANDS_SQL = "WITH " + FORECAST_CTE + """,
p AS (SELECT *, 100.0 * predicted_load / greatest(max(predicted_load) OVER (PARTITION BY site_id, zone), 1) AS pct
      FROM required)
SELECT site_id, zone, window_start, predicted_load, pct,
       CASE WHEN pct > 75 THEN 'HIGH' WHEN pct > 50 THEN 'MED' ELSE 'LOW' END AS band FROM p"""

QUEUE_WAIT_SQL = "WITH " + FORECAST_CTE + """,
rates(zone, rate) AS (VALUES ('checkin', 4.0), ('security', 8.0), ('gate', 10.0), ('departures_gate', 10.0),
                             ('arrivals', 6.0)),
u AS (SELECT r.*, r.units * x.rate AS s,
             least(1.0, r.predicted_load / greatest(1.0, 30.0 * r.units * x.rate)) AS utilisation
      FROM required r JOIN rates x USING (zone))
SELECT site_id, zone, window_start, units, utilisation,
       CASE WHEN units = 0 OR predicted_load = 0 THEN 0.0 WHEN utilisation >= 0.99 THEN 45.0
            ELSE round_even(least(45.0, (utilisation / (1 - utilisation)) / s) * 10, 0) / 10 END AS wait_min
FROM u"""

STAFFING_SAVINGS_SQL = "WITH " + FORECAST_CTE + """,
top AS (SELECT site_id, list_sort(tiers, 'DESC')[1].units AS top_units FROM policy WHERE zone = 'checkin'),
d AS (SELECT site_id, window_start::DATE AS day, count(*)::BIGINT AS windows, sum(units) * 0.5 AS planned_hours
      FROM required WHERE zone = 'checkin' GROUP BY ALL)
SELECT d.site_id, d.day, d.windows, d.planned_hours::DOUBLE AS planned_hours,
       (t.top_units * d.windows * 0.5)::DOUBLE AS flat_hours,
       greatest(t.top_units * d.windows * 0.5 - d.planned_hours, 0) * 18.0 AS daily_saving,
       greatest(t.top_units * d.windows * 0.5 - d.planned_hours, 0) * 18.0 * 365 AS annual_saving
FROM d LEFT JOIN top t USING (site_id)"""

ACKNOWLEDGE_ALERTS_SQL = "WITH " + FOLD_CTE + """
SELECT alert_id, site_id, coalesce(zone, 'checkin') AS zone, acknowledged_by, acknowledged_at FROM current_alerts"""

RESOLVE_ALERTS_SQL = "WITH " + FOLD_CTE + """
SELECT alert_id, status, acknowledged_by, acknowledged_at FROM current_alerts"""

ANNOTATE_ALERTS_SQL = "WITH " + FOLD_CTE + " SELECT alert_id, note FROM current_alerts"

ALERT_LIFECYCLE_SQL = "WITH " + FOLD_CTE + " SELECT * EXCLUDE (predicted_load) FROM current_alerts"

LIST_ALERTS_SQL = "WITH " + FOLD_CTE + """
SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY created_at DESC, window_start DESC, alert_id)::BIGINT
         AS position, alert_id, window_start, type, units_to_open, created_at
FROM current_alerts WHERE coalesce(zone, 'checkin') = 'checkin' AND status = 'OPEN'"""

ALERT_FEED_SQL = "WITH " + FOLD_CTE + """
SELECT alert_id, site_id, coalesce(zone, 'checkin') AS zone, window_start, status,
       CASE coalesce(zone, 'checkin') WHEN 'checkin' THEN 'desks' WHEN 'security' THEN 'lanes'
            WHEN 'arrivals' THEN 'staff' ELSE 'agents' END AS unit,
       CASE WHEN status = 'ACKNOWLEDGED' THEN 'acknowledged'
            WHEN units_to_add > 0 THEN 'open ' || units_to_add ELSE 'close ' || units_to_close END AS action_label
FROM current_alerts"""

ZONE_STATUS_SQL = "WITH " + POLICY_CTE + "," + STAFFING_CTE + "," + FOLD_CTE + """,
oa AS (SELECT site_id, coalesce(zone, 'checkin') AS zone, count(*) AS n FROM current_alerts
       WHERE status = 'OPEN' GROUP BY ALL),
pz AS (SELECT s.site_id, s.zone, s.units_open, coalesce(oa.n, 0)::BIGINT AS open_alerts
       FROM staffing s LEFT JOIN oa USING (site_id, zone))
SELECT * FROM pz
UNION ALL
SELECT site_id, NULL, sum(units_open)::BIGINT, sum(open_alerts)::BIGINT FROM pz GROUP BY site_id"""

APPLY_POLICY_SQL = "WITH " + POLICY_CTE + """,
u AS (SELECT * FROM policy_updates),
per_zone AS (SELECT site_id, zone, count(*)::BIGINT AS n,
                    arg_max(baseline, (requested_at, update_id)) FILTER (WHERE baseline IS NOT NULL) AS b,
                    arg_max(flow_factor, (requested_at, update_id)) FILTER (WHERE flow_factor IS NOT NULL) AS ff
             FROM u GROUP BY site_id, zone),
per_level AS (SELECT site_id, zone, level,
                     arg_max(threshold, (requested_at, update_id)) FILTER (WHERE threshold IS NOT NULL) AS th,
                     arg_max(units, (requested_at, update_id)) FILTER (WHERE units IS NOT NULL) AS un
              FROM u WHERE level IS NOT NULL GROUP BY ALL),
tiers AS (SELECT p.site_id, p.zone, unnest(p.tiers) AS t FROM policy p),
new_tiers AS (
  SELECT t.site_id, t.zone,
         list({'threshold': coalesce(l.th, t.t.threshold), 'units': coalesce(l.un, t.t.units), 'level': t.t.level}
              ORDER BY t.t.level) AS tiers
  FROM tiers t LEFT JOIN per_level l ON l.site_id = t.site_id AND l.zone = t.zone AND l.level = t.t.level
  GROUP BY t.site_id, t.zone)
SELECT p.site_id, p.zone, coalesce(z.b, p.baseline) AS baseline, coalesce(n.tiers, p.tiers) AS tiers,
       coalesce(z.ff, p.flow_factor) AS flow_factor, coalesce(z.n, 0)::BIGINT AS updates_applied
FROM policy p LEFT JOIN per_zone z USING (site_id, zone) LEFT JOIN new_tiers n USING (site_id, zone)"""

DECODE_SENSOR_PAYLOADS_SQL = "WITH " + READINGS_CTE + """
SELECT msg_id, site_id, device_eui, zone, ts, local_ts, window_start, count_in, count_out FROM readings"""

SENSOR_WINDOW_TOTALS_SQL = "WITH " + READINGS_CTE + """
SELECT site_id, zone, window_start, sum(count_in)::BIGINT AS total_in, sum(count_out)::BIGINT AS total_out,
       count(*)::BIGINT AS readings
FROM readings WHERE ts BETWEEN TIMESTAMPTZ '2025-11-03 00:00:00+00' - INTERVAL 504 HOUR
                           AND TIMESTAMPTZ '2025-11-03 00:00:00+00'
GROUP BY ALL"""

RECONCILE_CTE = FORECAST_CTE + "," + READINGS_CTE + """,
totals AS (SELECT site_id, zone, window_start, sum(count_in)::BIGINT AS total_in FROM readings GROUP BY ALL),
fw AS (SELECT *, time_bucket(INTERVAL 30 MINUTE, window_start + INTERVAL 1799 SECOND) AS bucket_start
       FROM forecast WHERE zone IN ('checkin', 'security', 'gate')),
joined AS (SELECT f.site_id, f.zone, f.window_start, f.predicted_load, t.total_in AS actual_count,
                  t.total_in / nullif(f.predicted_load, 0)::DOUBLE AS r
           FROM fw f LEFT JOIN totals t ON t.site_id = f.site_id AND t.zone = f.zone
                                       AND t.window_start = f.bucket_start),
reconciled AS (
  SELECT site_id, zone, window_start, predicted_load, actual_count,
         CASE WHEN actual_count IS NOT NULL AND predicted_load <> 0 THEN round_even(r * 100, 0) / 100 END AS ratio,
         CASE WHEN actual_count IS NULL THEN 'no_sensor_data'
              WHEN predicted_load = 0 OR r >= 1.2 THEN 'escalated'
              WHEN r >= 0.8 THEN 'confirmed' WHEN r < 0.5 THEN 'overestimated' ELSE 'within_range' END AS status
  FROM joined)"""

RECONCILE_FORECAST_SQL = "WITH " + RECONCILE_CTE + """
SELECT *, CASE WHEN status = 'no_sensor_data' THEN predicted_load
               WHEN status = 'within_range' THEN round_even((predicted_load + actual_count) / 2.0, 0)
               ELSE actual_count END::BIGINT AS corrected_load
FROM reconciled"""

RECONCILE_SUMMARY_SQL = "WITH " + RECONCILE_CTE + """
SELECT site_id, zone, count(*)::BIGINT AS windows,
       count(*) FILTER (WHERE status = 'confirmed')::BIGINT AS confirmed,
       count(*) FILTER (WHERE status = 'escalated')::BIGINT AS escalated,
       count(*) FILTER (WHERE status = 'within_range')::BIGINT AS within_range,
       count(*) FILTER (WHERE status = 'overestimated')::BIGINT AS overestimated,
       count(*) FILTER (WHERE status = 'no_sensor_data')::BIGINT AS no_data
FROM reconciled GROUP BY ALL"""

CALIBRATE_FLOW_SQL = "WITH " + POLICY_CTE + "," + READINGS_CTE + """,
tot AS (SELECT site_id, zone, window_start, sum(count_in) AS total_in FROM readings
        WHERE ts BETWEEN TIMESTAMPTZ '2025-11-03 00:00:00+00' - INTERVAL 48 HOUR
                     AND TIMESTAMPTZ '2025-11-03 00:00:00+00' GROUP BY ALL),
pairs AS (
  SELECT p.site_id, p.zone, u.total_in AS up, d.total_in AS down
  FROM policy p
  JOIN tot u ON u.site_id = p.site_id AND u.zone = CASE p.zone WHEN 'security' THEN 'checkin' ELSE 'security' END
  JOIN tot d ON d.site_id = p.site_id AND d.zone = p.zone
            AND d.window_start = time_bucket(INTERVAL 30 MINUTE, u.window_start + to_minutes(p.offset_min))
  WHERE p.zone IN ('security', 'gate')),
agg AS (SELECT site_id, zone, count(*) AS matches,
               count(*) FILTER (WHERE up > 0) AS n_ratios,
               quantile_cont(down::DOUBLE / up, 0.5) FILTER (WHERE up > 0) AS med
        FROM pairs GROUP BY ALL)
SELECT p.site_id, p.zone, coalesce(a.matches, 0)::BIGINT AS matches,
       CASE WHEN coalesce(a.matches, 0) >= 5 AND a.n_ratios > 0 THEN round_even(a.med * 1000, 0) / 1000 END
         AS flow_factor,
       p.flow_factor AS old_factor,
       CASE WHEN coalesce(a.matches, 0) >= 5 AND a.n_ratios > 0 THEN 'calibrated' ELSE 'insufficient_data' END
         AS status
FROM policy p LEFT JOIN agg a USING (site_id, zone) WHERE p.zone IN ('security', 'gate')"""

SQL_BY_QUERY = {
    "coerce_measures": COERCE_MEASURES_SQL,
    "dedup_flights": DEDUP_FLIGHTS_SQL,
    "dataset_profile": DATASET_PROFILE_SQL,
    "spread_checkin": SPREAD_CHECKIN_SQL,
    "spread_arrivals": SPREAD_ARRIVALS_SQL,
    "spread_boarding": SPREAD_BOARDING_SQL,
    "window_demand": WINDOW_DEMAND_SQL,
    "congestion_delay": CONGESTION_DELAY_SQL,
    "security_forecast": SECURITY_FORECAST_SQL,
    "gate_forecast": GATE_FORECAST_SQL,
    "required_staff": REQUIRED_STAFF_SQL,
    "current_staffing": CURRENT_STAFFING_SQL,
    "checkin_alerts": CHECKIN_ALERTS_SQL,
    "security_alerts": SECURITY_ALERTS_SQL,
    "gate_alerts": GATE_ALERTS_SQL,
    "arrivals_alerts": ARRIVALS_ALERTS_SQL,
    "boarding_alerts": BOARDING_ALERTS_SQL,
    "five_zone_alerts": FIVE_ZONE_ALERTS_SQL,
    "forecast_kpis": FORECAST_KPIS_SQL,
    "busiest_windows": BUSIEST_WINDOWS_SQL,
    "risk_windows": RISK_WINDOWS_SQL,
    "load_bands": LOAD_BANDS_SQL,
    "queue_wait": QUEUE_WAIT_SQL,
    "staffing_savings": STAFFING_SAVINGS_SQL,
    "acknowledge_alerts": ACKNOWLEDGE_ALERTS_SQL,
    "resolve_alerts": RESOLVE_ALERTS_SQL,
    "annotate_alerts": ANNOTATE_ALERTS_SQL,
    "alert_lifecycle_job": ALERT_LIFECYCLE_SQL,
    "list_alerts": LIST_ALERTS_SQL,
    "alert_feed": ALERT_FEED_SQL,
    "zone_status": ZONE_STATUS_SQL,
    "apply_policy": APPLY_POLICY_SQL,
    "decode_sensor_payloads": DECODE_SENSOR_PAYLOADS_SQL,
    "sensor_window_totals": SENSOR_WINDOW_TOTALS_SQL,
    "reconcile_forecast": RECONCILE_FORECAST_SQL,
    "reconcile_summary": RECONCILE_SUMMARY_SQL,
    "calibrate_flow": CALIBRATE_FLOW_SQL,
}

# --- features, labels and thresholds -------------------------------------------------

FEATURES_CTE = DEMAND_CTE + """,
ck AS (SELECT *, greatest(total_pax - 50 * checkin_desks, 0)::DOUBLE AS excess FROM demand WHERE zone = 'checkin'),
cong AS (
  SELECT *, list_reduce(list_prepend(0.0::DOUBLE, coalesce(list(excess) OVER (
              PARTITION BY site_id, dataset ORDER BY window_start ROWS BETWEEN 64 PRECEDING AND 1 PRECEDING), [])),
              lambda acc, x: 0.5 * acc + 0.5 * x) AS ema
  FROM ck),
cong2 AS (SELECT site_id, dataset, window_start, least(60.0, round_even(0.3 * ema * 10, 0) / 10) AS congestion_delay
          FROM cong),
lagged AS (
  SELECT d.*, c.congestion_delay,
         lag(total_pax, 1, 0) OVER w::DOUBLE AS pax_lag1, lag(total_pax, 2, 0) OVER w::DOUBLE AS pax_lag2,
         coalesce(avg(total_pax) OVER (PARTITION BY d.site_id, d.dataset, d.zone ORDER BY d.window_start
                                       ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0)::DOUBLE AS pax_roll3,
         hour(d.window_start)::BIGINT AS hour, minute(d.window_start)::BIGINT AS minute,
         (isodow(d.window_start) - 1)::BIGINT AS day_of_week
  FROM demand d LEFT JOIN cong2 c ON d.zone = 'checkin' AND c.site_id = d.site_id AND c.dataset = d.dataset
                                 AND c.window_start = d.window_start
  WINDOW w AS (PARTITION BY d.site_id, d.dataset, d.zone ORDER BY d.window_start)),
features AS (
  SELECT site_id, dataset, zone, window_start, total_pax, num_flights,
         CASE WHEN zone = 'checkin' AND avg_delay = 0 THEN congestion_delay ELSE avg_delay END AS avg_delay,
         CASE WHEN zone = 'checkin' AND avg_delay = 0 THEN least(90.0, 1.5 * congestion_delay)
              ELSE max_delay END AS max_delay,
         checkin_desks, congestion_delay, hour, minute, day_of_week,
         CASE WHEN hour IN (6, 7, 8, 17, 18, 19) THEN 1 ELSE 0 END::BIGINT AS is_peak_hour,
         hour + minute / 60.0 AS time_of_day,
         sin(2 * pi() * hour / 24.0) AS hour_sin, cos(2 * pi() * hour / 24.0) AS hour_cos,
         sin(2 * pi() * day_of_week / 7.0) AS dow_sin, cos(2 * pi() * day_of_week / 7.0) AS dow_cos,
         pax_lag1, pax_lag2, pax_roll3
  FROM lagged)"""

CHECKIN_FEATURE_COLUMNS = ("num_flights, avg_delay, max_delay, checkin_desks, congestion_delay, hour, minute, "
                           "day_of_week, is_peak_hour, time_of_day, hour_sin, hour_cos, dow_sin, dow_cos, "
                           "pax_lag1, pax_lag2, pax_roll3")


def _calendar_sql(col: str) -> str:
    return (f"hour({col})::BIGINT AS hour, minute({col})::BIGINT AS minute, "
            f"(isodow({col}) - 1)::BIGINT AS day_of_week, "
            f"CASE WHEN hour({col}) IN (6, 7, 8, 17, 18, 19) THEN 1 ELSE 0 END::BIGINT AS is_peak_hour, "
            f"hour({col}) + minute({col}) / 60.0 AS time_of_day, "
            f"sin(2 * pi() * hour({col}) / 24.0) AS hour_sin, cos(2 * pi() * hour({col}) / 24.0) AS hour_cos, "
            f"sin(2 * pi() * (isodow({col}) - 1) / 7.0) AS dow_sin, "
            f"cos(2 * pi() * (isodow({col}) - 1) / 7.0) AS dow_cos")


LABELS_CTE = FEATURES_CTE + "," + READINGS_CTE + """,
merged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT site_id, window_start, dataset AS source, total_pax, """ + CHECKIN_FEATURE_COLUMNS + """,
           row_number() OVER (PARTITION BY site_id, window_start ORDER BY dataset = 'schedule' DESC) AS rn
    FROM features WHERE zone = 'checkin') WHERE rn = 1),
sensor_totals AS (
  SELECT site_id, window_start, sum(count_in)::BIGINT AS total_in FROM readings
  WHERE zone = 'checkin' AND ts BETWEEN TIMESTAMPTZ '2025-11-03 00:00:00+00' - INTERVAL 504 HOUR
                                    AND TIMESTAMPTZ '2025-11-03 00:00:00+00'
  GROUP BY ALL),
labels AS (
  SELECT t.site_id, t.window_start, 'sensor' AS source, t.total_in AS total_pax,
         coalesce(m.num_flights, 0)::BIGINT AS num_flights,
         CASE WHEN m.site_id IS NULL THEN 0.0 ELSE m.avg_delay END AS avg_delay,
         CASE WHEN m.site_id IS NULL THEN 0.0 ELSE m.max_delay END AS max_delay,
         CASE WHEN m.site_id IS NULL THEN 3 ELSE m.checkin_desks END::BIGINT AS checkin_desks,
         CASE WHEN m.site_id IS NULL THEN 0.0 ELSE m.congestion_delay END AS congestion_delay,
         """ + _calendar_sql("t.window_start") + """,
         CASE WHEN m.site_id IS NULL THEN 0.0 ELSE m.pax_lag1 END AS pax_lag1,
         CASE WHEN m.site_id IS NULL THEN 0.0 ELSE m.pax_lag2 END AS pax_lag2,
         CASE WHEN m.site_id IS NULL THEN 0.0 ELSE m.pax_roll3 END AS pax_roll3
  FROM sensor_totals t LEFT JOIN merged m USING (site_id, window_start)),
training AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, window_start ORDER BY source = 'sensor' DESC) AS rn FROM (
      SELECT site_id, window_start, 'history' AS source, total_pax, """ + CHECKIN_FEATURE_COLUMNS + """
      FROM features WHERE zone = 'checkin' AND dataset = 'history'
      UNION ALL SELECT * FROM labels)) WHERE rn = 1)"""

CHECKIN_FEATURES_SQL = "WITH " + FEATURES_CTE + """
SELECT site_id, dataset, window_start, total_pax, """ + CHECKIN_FEATURE_COLUMNS + """
FROM features WHERE zone = 'checkin'"""

ZONE_FEATURE_COLUMNS = ("num_flights, avg_delay, max_delay, hour, minute, day_of_week, is_peak_hour, time_of_day, "
                        "hour_sin, hour_cos, dow_sin, dow_cos, pax_lag1, pax_lag2, pax_roll3")

ARRIVALS_FEATURES_SQL = "WITH " + FEATURES_CTE + """
SELECT site_id, dataset, window_start, total_pax, """ + ZONE_FEATURE_COLUMNS + " FROM features WHERE zone = 'arrivals'"

BOARDING_FEATURES_SQL = "WITH " + FEATURES_CTE + """
SELECT site_id, dataset, window_start, total_pax, """ + ZONE_FEATURE_COLUMNS + """
FROM features WHERE zone = 'departures_gate'"""

MERGE_FEATURE_SOURCES_SQL = "WITH " + LABELS_CTE + " SELECT * FROM merged"

SENSOR_LABELS_SQL = "WITH " + LABELS_CTE + " SELECT * FROM labels"

TRAINING_SET_SQL = "WITH " + LABELS_CTE + " SELECT * FROM training"

EFFECTIVE_LOAD_CTE = FEATURES_CTE + """,
effective AS (
  SELECT site_id, window_start, total_pax, avg_delay, total_pax * (1 + 0.4 * (avg_delay / 30)) AS effective_load
  FROM features WHERE zone = 'checkin' AND dataset = 'history' AND total_pax >= 10),
profile AS (
  SELECT site_id, count(*)::BIGINT AS windows, min(total_pax)::BIGINT AS min_pax,
         quantile_cont(effective_load, 0.25) AS p25, quantile_cont(effective_load, 0.5) AS p50,
         quantile_cont(effective_load, 0.75) AS p75, quantile_cont(effective_load, 0.9) AS p90,
         max(effective_load) AS max_load, avg(avg_delay) AS mean_delay_raw,
         avg(CASE WHEN avg_delay > 0 THEN 1.0 ELSE 0.0 END) AS share_delayed
  FROM effective GROUP BY site_id),
profile_out AS (
  SELECT site_id, windows, CASE WHEN windows >= 10 THEN 'ok' ELSE 'insufficient_data' END AS status,
         CASE WHEN windows >= 10 THEN min_pax END AS min_pax,
         CASE WHEN windows >= 10 THEN p25 END AS p25, CASE WHEN windows >= 10 THEN p50 END AS p50,
         CASE WHEN windows >= 10 THEN p75 END AS p75, CASE WHEN windows >= 10 THEN p90 END AS p90,
         CASE WHEN windows >= 10 THEN max_load END AS max_load,
         CASE WHEN windows >= 10 THEN round_even(mean_delay_raw * 10, 0) / 10 END AS mean_delay,
         CASE WHEN windows >= 10 THEN round_even(100 * share_delayed * 10, 0) / 10 END AS pct_delayed,
         CASE WHEN windows >= 10 THEN mean_delay_raw > 0 END AS any_delay
  FROM profile),
rec AS (
  SELECT site_id, status, p25, p75,
         greatest(10, 25 * round_even(p50 / 25, 0)) AS t1,
         greatest(10, 25 * round_even(p75 / 25, 0)) AS r75, greatest(10, 25 * round_even(p90 / 25, 0)) AS r90,
         greatest(1, floor(greatest(10, 25 * round_even(p25 / 25, 0)) / 150)) AS baseline,
         greatest(50.0, p75 / 2) AS capacity
  FROM profile_out),
rec2 AS (SELECT *, greatest(r75, t1 + 25) AS t2 FROM rec),
rec3 AS (SELECT *, greatest(r90, t2 + 25) AS t3, greatest(1, ceil(t1 / capacity)) AS d1 FROM rec2),
rec4 AS (SELECT *, greatest(greatest(1, ceil(t2 / capacity)), d1 + 1) AS d2 FROM rec3),
rec5 AS (SELECT *, greatest(greatest(1, ceil(t3 / capacity)), d2 + 1) AS d3 FROM rec4)"""

EFFECTIVE_LOAD_SQL = "WITH " + EFFECTIVE_LOAD_CTE + " SELECT * FROM effective"

LOAD_PROFILE_SQL = "WITH " + EFFECTIVE_LOAD_CTE + " SELECT * FROM profile_out"

RECOMMEND_THRESHOLDS_SQL = "WITH " + EFFECTIVE_LOAD_CTE + """
SELECT site_id, status,
       CASE WHEN status = 'ok' THEN baseline END::BIGINT AS baseline,
       CASE WHEN status = 'ok' THEN t1 END::BIGINT AS t1, CASE WHEN status = 'ok' THEN t2 END::BIGINT AS t2,
       CASE WHEN status = 'ok' THEN t3 END::BIGINT AS t3, CASE WHEN status = 'ok' THEN d1 END::BIGINT AS d1,
       CASE WHEN status = 'ok' THEN d2 END::BIGINT AS d2, CASE WHEN status = 'ok' THEN d3 END::BIGINT AS d3,
       CASE WHEN status = 'ok' THEN capacity END::DOUBLE AS capacity
FROM rec5"""

# --- sensors, matching and streams ----------------------------------------------------------

MATCH_READINGS_SQL = "WITH " + FORECAST_CTE + "," + READINGS_CTE + """,
fw AS (SELECT *, time_bucket(INTERVAL 30 MINUTE, window_start + INTERVAL 1799 SECOND) AS bucket_start
       FROM forecast WHERE zone IN ('checkin', 'security', 'gate'))
SELECT f.site_id, f.zone, f.window_start, f.bucket_start, r.msg_id, r.count_in
FROM fw f JOIN readings r ON r.site_id = f.site_id AND r.zone = f.zone AND r.window_start = f.bucket_start"""

FORECAST_METRICS_SQL = "WITH " + LABELS_CTE + """,
pairs AS (SELECT d.site_id, d.total_pax::DOUBLE AS p, t.total_in::DOUBLE AS a
          FROM demand d JOIN sensor_totals t USING (site_id, window_start)
          WHERE d.dataset = 'schedule' AND d.zone = 'checkin')
SELECT site_id, count(*)::BIGINT AS pairs, round_even(avg(abs(p - a)) * 100, 0) / 100 AS mae,
       round_even(sqrt(avg((p - a) * (p - a))) * 100, 0) / 100 AS rmse,
       round_even(100 * avg(CASE WHEN a >= 10 THEN abs(p - a) / a END) * 100, 0) / 100 AS mape
FROM pairs GROUP BY site_id"""

UPCOMING_BOARD_SQL = "WITH " + FORECAST_CTE + """,
slots AS (SELECT s.site_id, k::BIGINT AS slot, TIMESTAMP '2025-10-27 06:00:00' + to_minutes(30 * (k - 1)) AS slot_start
          FROM (SELECT DISTINCT site_id FROM sites) s, range(1, 7) r(k)),
agg AS (SELECT site_id, time_bucket(INTERVAL 30 MINUTE, window_start) AS slot_start, zone,
               sum(predicted_load) AS load FROM required GROUP BY ALL)
SELECT s.site_id, s.slot, s.slot_start,
       coalesce(sum(a.load) FILTER (WHERE a.zone = 'checkin'), 0)::BIGINT AS checkin,
       coalesce(sum(a.load) FILTER (WHERE a.zone = 'security'), 0)::BIGINT AS security,
       coalesce(sum(a.load) FILTER (WHERE a.zone = 'gate'), 0)::BIGINT AS gate,
       coalesce(sum(a.load) FILTER (WHERE a.zone = 'arrivals'), 0)::BIGINT AS arrivals,
       coalesce(sum(a.load) FILTER (WHERE a.zone = 'departures_gate'), 0)::BIGINT AS departures_gate
FROM slots s LEFT JOIN agg a USING (site_id, slot_start) GROUP BY s.site_id, s.slot, s.slot_start"""

STREAM_INGEST_SQL = "WITH " + READINGS_CTE + """
SELECT msg_id, site_id, device_eui, zone, ts, window_start, count_in, count_out FROM readings"""

APPEND_READINGS_SQL = "WITH " + READINGS_CTE + """
SELECT msg_id, site_id, device_eui, zone, ts, window_start, count_in, count_out, local_ts::DATE AS reading_date
FROM readings"""

STREAM_WINDOW_TOTALS_SQL = "WITH " + READINGS_CTE + """
SELECT site_id, zone, window_start, sum(count_in)::BIGINT AS total_in, sum(count_out)::BIGINT AS total_out,
       count(*)::BIGINT AS readings
FROM readings GROUP BY ALL"""

STREAM_RECONCILE_SQL = RECONCILE_FORECAST_SQL.replace(
    "FROM reconciled", "FROM reconciled WHERE status <> 'no_sensor_data'")

SQL_BY_QUERY.update({
    "checkin_features": CHECKIN_FEATURES_SQL,
    "arrivals_features": ARRIVALS_FEATURES_SQL,
    "boarding_features": BOARDING_FEATURES_SQL,
    "effective_load": EFFECTIVE_LOAD_SQL,
    "load_profile": LOAD_PROFILE_SQL,
    "recommend_thresholds": RECOMMEND_THRESHOLDS_SQL,
    "match_readings": MATCH_READINGS_SQL,
    "forecast_metrics": FORECAST_METRICS_SQL,
    "upcoming_board": UPCOMING_BOARD_SQL,
    "append_readings": APPEND_READINGS_SQL,
    "sensor_feedback_job": RECONCILE_FORECAST_SQL,
})

# --- policy writes, snapshots and briefings ---------------------------------------------

THRESHOLD_AUTODETECT_SQL = "WITH " + EFFECTIVE_LOAD_CTE + "," + POLICY_CTE + """,
new AS (SELECT site_id, baseline::BIGINT AS b,
               [{'threshold': t1::BIGINT, 'units': d1::BIGINT, 'level': 1::BIGINT},
                {'threshold': t2::BIGINT, 'units': d2::BIGINT, 'level': 2::BIGINT},
                {'threshold': t3::BIGINT, 'units': d3::BIGINT, 'level': 3::BIGINT}] AS t
        FROM rec5 WHERE status = 'ok')
SELECT p.site_id, coalesce(n.b, p.baseline) AS baseline, coalesce(n.t, p.tiers) AS tiers,
       coalesce(n.b IS NOT NULL AND (n.b <> p.baseline OR
                list_sort(n.t, 'ASC') <> list_sort(p.tiers, 'ASC')), false) AS changed
FROM policy p LEFT JOIN new n USING (site_id) WHERE p.zone = 'checkin'"""

REPLACE_SNAPSHOT_SQL = "WITH " + PREPARED_FLIGHTS_CTE + """
SELECT site_id, dataset AS kind, flight_id, scheduled_time, pax_count, delay_min, checkin_desks FROM prepared"""

OPERATIONS_SUMMARY_SQL = "WITH " + ALERTS_CTE + """,
ck AS (SELECT site_id, window_start, total_pax AS predicted_load FROM demand
       WHERE dataset = 'schedule' AND zone = 'checkin'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY predicted_load DESC, window_start) AS rk
           FROM ck),
top AS (SELECT site_id, list({'window_start': window_start, 'predicted_load': predicted_load} ORDER BY rk) AS busiest
        FROM ranked WHERE rk <= 3 GROUP BY site_id),
risk AS (SELECT site_id, count(*) AS n FROM ck WHERE predicted_load >= 500 GROUP BY site_id),
al AS (SELECT site_id, count(*) AS n, sum(units_to_open) AS target, sum(units_to_add) AS added
       FROM alerts WHERE zone = 'checkin' GROUP BY site_id)
SELECT s.site_id, t.busiest, coalesce(r.n, 0)::BIGINT AS risk_windows, coalesce(a.n, 0)::BIGINT AS alerts,
       coalesce(a.target, 0)::BIGINT AS target_units, coalesce(a.added, 0)::BIGINT AS added_units,
       'Busiest check-in windows: ' ||
       array_to_string(list_transform(t.busiest, lambda b: strftime(b.window_start, '%H:%M') || ' (' ||
                                                            b.predicted_load || ')'), ', ') ||
       '. ' || coalesce(r.n, 0) || ' window(s) at or above 500 passengers. ' || coalesce(a.n, 0) ||
       ' check-in alert(s), target desks ' || coalesce(a.target, 0) || ', additional desks ' ||
       coalesce(a.added, 0) || '.' AS summary
FROM (SELECT DISTINCT site_id FROM ck) s LEFT JOIN top t USING (site_id) LEFT JOIN risk r USING (site_id)
     LEFT JOIN al a USING (site_id)"""

NOTIFICATION_OUTBOX_SQL = "WITH " + POLICY_CTE + "," + FOLD_CTE + """,
open_alerts AS (SELECT alert_id, site_id, coalesce(zone, 'checkin') AS zone, predicted_load, window_start,
                       units_to_open
                FROM current_alerts WHERE status = 'OPEN' AND suffix(type, '_open')),
lv AS (SELECT o.*, coalesce(list_sort(list_filter(p.tiers, lambda t: t.threshold <= o.predicted_load),
                                      'DESC')[1].level, 0)::BIGINT AS level
       FROM open_alerts o LEFT JOIN policy p USING (site_id, zone))
SELECT l.alert_id, r.employee_id, r.device_token, l.level,
       CASE l.level WHEN 1 THEN 'moderate' WHEN 2 THEN 'high' ELSE 'critical' END AS severity,
       'Staffing alert (' || CASE l.level WHEN 1 THEN 'moderate' WHEN 2 THEN 'high' ELSE 'critical' END ||
         '): ' || l.zone AS title,
       l.zone || ' at ' || strftime(l.window_start, '%H:%M') || ': load ' || l.predicted_load || ' needs ' ||
         l.units_to_open || ' ' || CASE l.zone WHEN 'checkin' THEN 'desks' WHEN 'security' THEN 'lanes'
                                    WHEN 'arrivals' THEN 'staff' ELSE 'agents' END AS body
FROM lv l JOIN recipients r ON r.site_id = l.site_id
WHERE r.active AND r.device_token IS NOT NULL AND r.device_token <> ''"""

SQL_BY_QUERY.update({
    "threshold_autodetect_job": THRESHOLD_AUTODETECT_SQL,
    "replace_snapshot": REPLACE_SNAPSHOT_SQL,
    "operations_summary": OPERATIONS_SUMMARY_SQL,
    "notification_outbox": NOTIFICATION_OUTBOX_SQL,
})

# --- uploaded files ------------------------------------------------------------------------

SCAN_SCHEDULES_SQL = r"""
WITH acc AS (
  SELECT file_name, uploaded_at, site_id, line_no,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS text
  FROM schedule_uploads WHERE suffix(file_name, '.csv')),
hdr AS (
  SELECT file_name, uploaded_at, text AS header,
         length(text) - length(replace(text, ',', '')) AS n1, length(text) - length(replace(text, ';', '')) AS n2,
         length(text) - length(replace(text, chr(9), '')) AS n3, length(text) - length(replace(text, '|', '')) AS n4
  FROM acc WHERE line_no = 0),
delim AS (
  SELECT file_name, uploaded_at, header,
         CASE WHEN n1 >= n2 AND n1 >= n3 AND n1 >= n4 THEN ',' WHEN n2 >= n3 AND n2 >= n4 THEN ';'
              WHEN n3 >= n4 THEN chr(9) ELSE '|' END AS delimiter
  FROM hdr),
names AS (
  SELECT file_name, uploaded_at, delimiter,
         list_transform(string_split(header, delimiter),
                        lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS names
  FROM delim),
lines AS (
  SELECT a.file_name, a.uploaded_at, a.site_id, a.line_no, n.delimiter, n.names,
         string_split(a.text, n.delimiter) AS fields
  FROM acc a JOIN names n USING (file_name, uploaded_at)
  WHERE a.line_no > 0 AND regexp_replace(a.text, '^\s+|\s+$', '', 'g') <> ''),
cells AS (
  SELECT file_name, uploaded_at, site_id, line_no, delimiter, fields,
         unnest(range(len(names))) AS i, unnest(names) AS col_name
  FROM lines)
SELECT file_name, uploaded_at, site_id, line_no, i::BIGINT AS col_pos, col_name, fields[i + 1] AS value, delimiter
FROM cells"""

SQL_BY_QUERY["scan_schedules"] = SCAN_SCHEDULES_SQL
