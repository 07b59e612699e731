"""DuckDB SQL fragments shared by the ``*_SQL`` constants."""

NOW = "TIMESTAMPTZ '2026-01-03 14:37:00+00'"
TODAY_FILTER = "year = '2026' AND month = '01' AND day = '03'"
LATENCY_SECONDS = "date_sub('second', event_timestamp, processed_at)"
VOLUME_AGGREGATES = (
    "count(*) AS record_count, count(DISTINCT device_id) AS unique_devices"
)
JSON_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
SCORABLE_READINGS = (
    "(SELECT * FROM readings WHERE device_type IS NOT NULL AND isfinite(metric_value))"
)


def rounded(expr: str, scale: int) -> str:
    """Return SQL that rounds finite values to ``scale`` places after a cast to ``DECIMAL(38, 9)``."""
    return (
        f"CASE WHEN isfinite({expr}) THEN round(({expr})::DECIMAL(38, 9), {scale})::DOUBLE "
        f"ELSE {expr} END"
    )


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses an ISO 8601 string as a timestamp, yielding null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS TIMESTAMPTZ), NULL)"


def format_timestamp(timestamp: str) -> str:
    """Return SQL that formats a timestamp as the ISO 8601 string written to payloads."""
    return f"strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%f+00:00')"


def date_parts(timestamp: str) -> str:
    """Return SQL that derives the year, month and day partition columns from a timestamp."""
    return (
        f"strftime({timestamp}, '%Y') AS year, strftime({timestamp}, '%m') AS month, "
        f"strftime({timestamp}, '%d') AS day"
    )


def parse_json_object(expr: str) -> str:
    """Return SQL that parses a JSON object, yielding null for any other input."""
    return (
        f"CASE WHEN json_valid({expr}) THEN "
        f"CASE WHEN json_type({expr}) = 'OBJECT' THEN ({expr})::JSON END END"
    )


def extract_json_string(key: str) -> str:
    """Return SQL that extracts ``key`` from ``doc``, yielding null unless the value is a string."""
    return f"CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR' THEN doc ->> '$.{key}' END"


def default_time_if_missing(key: str, value: str, default_time: str) -> str:
    """Return SQL that yields ``value``, or the formatted ``default_time`` if ``doc`` lacks ``key``."""
    return f"CASE WHEN json_exists(doc, '$.{key}') THEN {value} ELSE {format_timestamp(default_time)} END"


def parse_events(documents: str) -> str:
    """Return a subquery that adds the event schema's fields, parsed from the ``doc`` column."""

    def extract_number(path: str) -> str:
        return (
            f"CASE WHEN json_type(doc, '{path}') IN {JSON_NUMERIC_TYPES} "
            f"THEN try_cast(doc ->> '{path}' AS DOUBLE) END"
        )

    return f"""(
    SELECT *, doc ->> '$.device_id' AS device_id, doc ->> '$.device_type' AS device_type,
           struct_pack(lat := {extract_number("$.location.lat")}, lon := {extract_number("$.location.lon")},
                       district := doc ->> '$.location.district') AS location,
           doc ->> '$.timestamp' AS timestamp,
           CASE WHEN json_type(doc, '$.metrics') = 'OBJECT' AND list_has_all(
                    ['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(doc, '$.metrics.*'))
                THEN try_cast(doc -> '$.metrics' AS MAP(VARCHAR, DOUBLE)) END AS metrics,
           doc ->> '$.status' AS status, doc ->> '$.processed_at' AS processed_at
    FROM {documents})"""


def refine_events(events: str) -> str:
    """Return a subquery that flattens raw events into readings and drops invalid rows."""
    return f"""(
    SELECT *, {date_parts("event_timestamp")}
    FROM (SELECT device_id, device_type, location.lat AS latitude, location.lon AS longitude,
                 location.district AS district, {parse_timestamp("timestamp")} AS event_timestamp,
                 unnest(map_keys(metrics)) AS metric_name,
                 unnest(map_values(metrics)) AS metric_value,
                 status, {parse_timestamp("processed_at")} AS processed_at
          FROM {events})
    WHERE device_id IS NOT NULL AND event_timestamp IS NOT NULL AND metric_value IS NOT NULL
      AND abs(latitude) <= 90 AND abs(longitude) <= 180)"""


def compute_baselines(readings: str) -> str:
    """Return a subquery for the mean and standard deviation per device type and metric.

    Groups with non-finite values or zero variance are excluded.
    """
    return f"""(
    SELECT device_type, metric_name, avg(metric_value) AS mean_val,
           stddev_samp(metric_value) FILTER (isfinite(metric_value)) AS stddev_val
    FROM {readings} GROUP BY ALL
    HAVING bool_and(isfinite(metric_value)) AND min(metric_value) < max(metric_value))"""


def detect_spikes(readings: str) -> str:
    """Return a subquery for readings above three times the mean of the previous ten in the series."""
    return f"""(
    SELECT device_id, metric_name, metric_value, event_timestamp,
           avg(metric_value) OVER (
               PARTITION BY device_id, metric_name ORDER BY event_timestamp, metric_value
               ROWS 10 PRECEDING EXCLUDE CURRENT ROW) AS rolling_avg
    FROM {readings}
    QUALIFY isfinite(metric_value + rolling_avg)
        AND least(rolling_avg, metric_value - 3 * rolling_avg) > 1e-9)"""


def recent_readings(lookback: str) -> str:
    """Return a subquery for readings within a lookback interval such as ``7 DAY``."""
    return (
        f"(SELECT * FROM readings WHERE event_timestamp >= {NOW} - INTERVAL {lookback})"
    )


RAW_READINGS = refine_events("raw_events")
LINE_DOCUMENTS = f"(SELECT *, {parse_json_object('line')} AS doc FROM raw_lines)"
LINE_EVENTS = parse_events(LINE_DOCUMENTS)

RECORDS = """(
    SELECT batch_id, shard_id, delivered_at, position, unnest(record.kinesis)
    FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS position
          FROM stream_batches))"""
RECORD_DOCUMENTS = f"""(
    SELECT *, {parse_json_object("text")} AS doc
    FROM (SELECT *, try(from_base64(data)) AS content, try(decode(content)) AS text
          FROM {RECORDS}))"""

LABELLED_SAMPLES = """(
    SELECT *, coalesce(array_to_string(list_transform(list_sort(map_entries(dimensions)),
                  lambda pair: concat(pair.key, '=', pair.value)), ','), '') AS dims
    FROM metric_samples WHERE isfinite(value))"""


def compute_monitor_values(
    monitors: str, key_column: str, samples: str = "metric_samples"
) -> str:
    """Return a subquery that aggregates samples per period for each chart series or alarm rule."""
    return f"""(
    SELECT w.{key_column},
           to_timestamp(floor(epoch(s.ts) / w.period_seconds) * w.period_seconds) AS period_start,
           count(*) AS sample_count,
           CASE WHEN min(w.statistic) = 'Sum' THEN sum(s.value)
                ELSE quantile_cont(s.value, 0.99) END AS value
    FROM {monitors} w JOIN {samples} s USING (namespace, metric_name)
    WHERE isfinite(s.value)
      AND list_sort(map_entries(w.dimensions)) = coalesce(list_sort(map_entries(s.dimensions)), [])
    GROUP BY 1, 2)"""


def alarm_states(samples: str = "metric_samples") -> str:
    """Return a subquery for each alarm rule's current and previous state in every period."""
    return f"""(
    WITH periods AS (
        SELECT *, unnest(generate_series(TIMESTAMPTZ '2026-01-01 00:00:00+00',
                   {NOW} - to_seconds(period_seconds), to_seconds(period_seconds))) AS period_start
        FROM alarm_rules),
    judged AS (
        SELECT *, coalesce(CASE comparison WHEN 'GreaterThanThreshold' THEN value > threshold
                           ELSE value < threshold END, missing_breaches) AS breach
        FROM periods LEFT JOIN {compute_monitor_values("alarm_rules", "alarm", samples)}
             USING (alarm, period_start)),
    states AS (
        SELECT *, CASE WHEN evaluation_periods = count(*) FILTER (breach) OVER (
                           PARTITION BY alarm ORDER BY period_start
                           ROWS evaluation_periods - 1 PRECEDING)
                  THEN 'ALARM' ELSE 'OK' END AS state
        FROM judged)
    SELECT *, lag(state, 1, 'OK') OVER (PARTITION BY alarm ORDER BY period_start) AS old_state
    FROM states)"""
