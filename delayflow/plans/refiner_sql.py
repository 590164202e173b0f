"""Reference SQL (DuckDB dialect) for the refiner jobs, used by the tests as an independent check.

Each constant is a complete query over views named like the landed tables
(observation_log, ...). They restate the decoding and refining rules with
DuckDB's JSON functions, so a disagreement points at a rule, not at shared code.
"""

from delayflow.functions.codec import INTEGRAL_RANGES, OBSERVATION_FIELDS


def _field_text(name: str) -> str:
    return f"CASE WHEN is_obj THEN json_extract_string(payload, '$.\"{name}\"') END AS t_{name}"


def _field_value_and_ok(name: str, kind: str) -> tuple[str, str]:
    t = f"t_{name}"
    d = f"try_cast({t} AS DOUBLE)"
    if kind == "string":
        return f"{t} AS {name}", "true"
    finite = f"coalesce(isfinite({d}), false)"
    if kind == "double":
        return f"coalesce({d}, 0.0) AS {name}", f"({t} IS NULL OR {finite})"
    lo, hi = INTEGRAL_RANGES[kind]
    ok = f"({t} IS NULL OR ({finite} AND {d} = floor({d}) AND {d} >= {float(lo)} AND {d} <= {float(hi)}))"
    if kind == "bigint":
        value = (f"coalesce(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS BIGINT) "
                 f"ELSE try_cast({d} AS BIGINT) END, 0)")
    else:
        value = f"coalesce(try_cast({d} AS {kind.upper()}), 0)"
    return f"CAST({value} AS {kind.upper()}) AS {name}", ok


def _parsed_messages_cte() -> str:
    texts = ",\n    ".join(_field_text(n) for n, _ in OBSERVATION_FIELDS)
    values, oks = zip(*(_field_value_and_ok(n, k) for n, k in OBSERVATION_FIELDS))
    return f"""msgs AS (
  SELECT msg_partition, msg_offset, any_value(batch_id) AS batch_id, any_value(payload) AS payload
  FROM observation_log GROUP BY msg_partition, msg_offset
), objs AS (
  SELECT *, CASE WHEN payload IS NULL OR starts_with(payload, chr(65279)) THEN false
                 WHEN NOT json_valid(payload) THEN false
                 ELSE coalesce(json_type(payload) = 'OBJECT', false) END AS is_obj
  FROM msgs
), texts AS (
  SELECT msg_partition, msg_offset, batch_id, payload, is_obj,
    {texts}
  FROM objs
), checked AS (
  SELECT msg_partition, msg_offset, batch_id, payload, is_obj,
    {(" AND ").join(oks)} AS all_ok,
    {(", ").join(values)}
  FROM texts
), decoded AS (
  SELECT msg_partition, msg_offset, batch_id, {", ".join(n for n, _ in OBSERVATION_FIELDS)}
  FROM checked WHERE is_obj AND all_ok
)"""


PARSED_MESSAGES_CTE = _parsed_messages_cte()

ROUTE_NUMBER_SQL = "try_cast(nullif(regexp_extract({c}, '^[^_]*_([+-]?[0-9]+)(_|$)', 1), '') AS INTEGER)"
STOP_NUMBER_SQL = "try_cast(nullif(regexp_extract({c}, '^[^_]*_[^_]([+-]?[0-9]+)(_|$)', 1), '') AS INTEGER)"

VISITS_CTE = PARSED_MESSAGES_CTE + """, visits AS (
  SELECT batch_id, month, dayOfWeek, lastUpdateTime, routeId, tripId, stopId, hour,
    avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity, avg(pressure) AS avg_pressure,
    avg(snow) AS avg_snow, avg(rain) AS avg_rain, avg(visibility) AS avg_visibility, avg(value) AS avg_value,
    sum(arrivalDiff) AS sum_arrivalDiff, sum(departureDiff) AS sum_departureDiff,
    max(alert) AS max_alert, count(*) AS n_messages
  FROM decoded GROUP BY batch_id, month, dayOfWeek, lastUpdateTime, routeId, tripId, stopId, hour
), numbered AS (
  SELECT *, """ + ROUTE_NUMBER_SQL.format(c="routeId") + """ AS route_no,
            """ + STOP_NUMBER_SQL.format(c="stopId") + """ AS stop_no
  FROM visits
), refined AS (
  SELECT batch_id, month, dayOfWeek, hour, route_no AS routeId, stop_no AS stopId,
    avg_temperature AS temperature, avg_humidity AS humidity, avg_pressure AS pressure, avg_snow AS snow,
    avg_rain AS rain, avg_visibility AS visibility, max_alert AS alert, sum_departureDiff AS label
  FROM numbered WHERE route_no IS NOT NULL AND stop_no IS NOT NULL
), passing AS (
  SELECT * FROM refined WHERE label > 0 AND label < 1500000 AND NOT isnan(label)
)"""

DECODED_OBSERVATIONS = "WITH " + PARSED_MESSAGES_CTE + "\nSELECT * FROM decoded"

REFUSED_OBSERVATIONS = "WITH " + PARSED_MESSAGES_CTE + """
SELECT msg_partition, msg_offset, batch_id,
  CASE WHEN NOT is_obj THEN 'not_json' ELSE 'bad_value' END AS reason, payload
FROM checked WHERE NOT is_obj OR NOT all_ok"""

VISIT_AGGREGATES = "WITH " + VISITS_CTE + """
SELECT batch_id, month, dayOfWeek, lastUpdateTime, routeId, tripId, stopId, hour, avg_temperature, avg_humidity,
  avg_pressure, avg_snow, avg_rain, avg_visibility, avg_value, sum_arrivalDiff, sum_departureDiff, max_alert,
  n_messages
FROM visits"""

ROUTE_NUMBERS = "WITH " + PARSED_MESSAGES_CTE + """
SELECT routeId, """ + ROUTE_NUMBER_SQL.format(c="routeId") + """ AS route_no FROM (SELECT DISTINCT routeId FROM decoded)"""

STOP_NUMBERS = "WITH " + PARSED_MESSAGES_CTE + """
SELECT stopId, """ + STOP_NUMBER_SQL.format(c="stopId") + """ AS stop_no FROM (SELECT DISTINCT stopId FROM decoded)"""

REFINED_VISITS = "WITH " + VISITS_CTE + "\nSELECT * FROM refined"

VISITS_WITH_BAD_IDS = "WITH " + VISITS_CTE + """
SELECT batch_id, month, dayOfWeek, lastUpdateTime, routeId, tripId, stopId, hour, sum_departureDiff AS label,
  CASE WHEN route_no IS NULL AND stop_no IS NULL THEN 'bad_both' WHEN route_no IS NULL THEN 'bad_route'
       ELSE 'bad_stop' END AS reason
FROM numbered WHERE route_no IS NULL OR stop_no IS NULL"""

PASSING_VISITS = "WITH " + VISITS_CTE + "\nSELECT * FROM passing"

BATCH_PASS_COUNTS = "WITH " + VISITS_CTE + """
SELECT batch_id,
  count(*) FILTER (WHERE route_no IS NOT NULL AND stop_no IS NOT NULL) AS n_refined,
  count(*) FILTER (WHERE route_no IS NOT NULL AND stop_no IS NOT NULL
                   AND sum_departureDiff > 0 AND sum_departureDiff < 1500000 AND NOT isnan(sum_departureDiff)) AS n_passing,
  count(*) FILTER (WHERE route_no IS NULL OR stop_no IS NULL) AS n_rejected_visits,
  count(*) FILTER (WHERE route_no IS NOT NULL AND stop_no IS NOT NULL
                   AND sum_departureDiff > 0 AND sum_departureDiff < 1500000 AND NOT isnan(sum_departureDiff)) > 0
    AS published
FROM numbered GROUP BY batch_id"""

GATED_ARCHIVE = "WITH " + VISITS_CTE + """
SELECT * FROM refined WHERE batch_id IN (SELECT batch_id FROM passing)"""

GATED_TRAINING_FEED = "WITH " + VISITS_CTE + """
SELECT batch_id, label, [CAST(routeId AS DOUBLE), CAST(stopId AS DOUBLE), CAST(month AS DOUBLE),
  CAST(dayOfWeek AS DOUBLE), CAST(hour AS DOUBLE), CAST(alert AS DOUBLE), temperature, rain + snow, visibility]
  AS features
FROM passing"""

HELD_BATCHES = "WITH " + VISITS_CTE + """
SELECT batch_id, count(*) AS n_refined, min(label) AS min_label,
  CASE WHEN bool_or(isnan(label)) THEN 'NaN'::DOUBLE ELSE max(label) END AS max_label
FROM refined GROUP BY batch_id
HAVING count(*) FILTER (WHERE label > 0 AND label < 1500000 AND NOT isnan(label)) = 0"""
