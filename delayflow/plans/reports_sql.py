"""Reference SQL (DuckDB dialect) for delay and archive reports, used by the tests as an independent check."""

from delayflow.plans.refiner_sql import PARSED_MESSAGES_CTE, VISITS_CTE

ROUTE_DELAY_SUMMARY = "WITH " + VISITS_CTE + """
SELECT routeId, count(*) AS n_visits,
  count(*) FILTER (WHERE label > 0 AND label < 1500000 AND NOT isnan(label)) AS n_passing,
  avg(label) FILTER (WHERE label > 0 AND label < 1500000 AND NOT isnan(label)) AS avg_label,
  max(label) FILTER (WHERE label > 0 AND label < 1500000 AND NOT isnan(label)) AS max_label,
  CASE WHEN count(*) FILTER (WHERE label > 0 AND label < 1500000 AND NOT isnan(label)) > 0 THEN
    (count(*) FILTER (WHERE label > 300 AND label < 1500000 AND NOT isnan(label)))::DOUBLE
    / count(*) FILTER (WHERE label > 0 AND label < 1500000 AND NOT isnan(label)) END AS share_over_300
FROM refined GROUP BY routeId"""

STOP_DELAY_SUMMARY = "WITH " + VISITS_CTE + """
SELECT stopId, count(*) AS n_visits, count(DISTINCT routeId) AS n_routes, avg(label) AS avg_label,
  avg(rain + snow) AS avg_precipitation
FROM passing GROUP BY stopId"""

HOURLY_DELAY_PROFILE = "WITH " + VISITS_CTE + """
SELECT dayOfWeek, hour, count(*) AS n_visits, avg(label) AS avg_label, avg(alert) AS avg_alert
FROM passing GROUP BY dayOfWeek, hour"""

WEATHER_DELAY_BANDS = "WITH " + VISITS_CTE + """
SELECT CASE WHEN rain + snow >= 1 THEN 'heavy' WHEN rain + snow > 0 THEN 'light' ELSE 'dry' END AS precip_band,
  temperature < 0 AS frost, count(*) AS n_visits, avg(label) AS avg_label, avg(visibility) AS avg_visibility
FROM passing GROUP BY 1, 2"""

ALERT_DELAY_IMPACT = "WITH " + VISITS_CTE + """
SELECT routeId, alert, count(*) AS n_visits, avg(label) AS avg_label FROM passing GROUP BY routeId, alert"""

LABEL_RANGE_REPORT = "WITH " + VISITS_CTE + """
SELECT batch_id, count(*) FILTER (WHERE label <= 0) AS n_low,
  count(*) FILTER (WHERE label > 0 AND label < 1500000 AND NOT isnan(label)) AS n_inside,
  count(*) FILTER (WHERE label >= 1500000 OR isnan(label)) AS n_high
FROM refined GROUP BY batch_id"""

ARRIVAL_DELAY_SUMMARY = "WITH " + VISITS_CTE + """
SELECT route_no, count(*) AS n_groups, avg(sum_arrivalDiff) AS avg_arrival, avg(sum_departureDiff) AS avg_departure,
  avg(CASE WHEN sum_departureDiff > sum_arrivalDiff THEN 1.0 ELSE 0.0 END) AS share_dwell
FROM numbered WHERE route_no IS NOT NULL GROUP BY route_no"""

VEHICLE_MODEL_REPORT = "WITH " + PARSED_MESSAGES_CTE + """
SELECT vehicleModel, count(*) AS n_messages, avg(departureDiff) AS avg_departure,
  count(*) FILTER (WHERE alert > 0) AS n_alerts
FROM decoded GROUP BY vehicleModel"""

ARCHIVE_QUALITY_REPORT = """
SELECT batch_id, count(*) AS n_rows, count(*) FILTER (WHERE routeId IS NULL OR stopId IS NULL) AS n_null_ids,
  count(*) FILTER (WHERE label <= 0) AS n_low, count(*) FILTER (WHERE label >= 1500000 OR isnan(label)) AS n_high,
  count(*) FILTER (WHERE routeId IS NOT NULL AND stopId IS NOT NULL AND label > 0 AND label < 1500000
                   AND NOT isnan(label)) AS n_usable
FROM refined_archive GROUP BY batch_id"""

FEATURE_VECTORS = """
SELECT batch_id, routeId::DOUBLE AS route, stopId::DOUBLE AS stop, month::DOUBLE AS month,
  dayOfWeek::DOUBLE AS day_of_week, hour::DOUBLE AS hour, alert::DOUBLE AS alert, temperature,
  rain + snow AS precipitation, visibility, label
FROM refined_archive
WHERE routeId IS NOT NULL AND stopId IS NOT NULL AND label > 0 AND label < 1500000 AND NOT isnan(label)"""

