"""DuckDB SQL reference implementations of the feed queries, used in tests."""

from freshet.schemas import READINGS

NUMBER_REGEX = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"
FINITE_READINGS = ", ".join(f"if(isfinite({name}), {name}, NULL)" for name in READINGS)
UNPACKED_READINGS = ", ".join(
    f"readings[{index}] AS {name}" for index, name in enumerate(READINGS, start=1)
)

# Defines `datagrams`, each with its rejection reason or parsed fields, and `lines`, the valid data lines among them.
PARSED_FEED_CTES = f"""
fielded AS (
    SELECT *, payload IS NOT DISTINCT FROM 'complete' AS is_marker,
           list_filter(string_split(trim(coalesce(payload, ''), e' \\r\\n'), ' '), lambda f: f <> '') AS fields
    FROM telemetry_feed),
judged AS (
    SELECT *, CASE
        WHEN len(fields) = 0 THEN 'empty'
        WHEN len(fields) <> 26 THEN 'field_count'
        WHEN len([f FOR f IN fields[1:2] IF regexp_full_match(f, '[0-9]{{1,18}}')]) < 2 THEN 'bad_key'
        WHEN len([f FOR f IN fields[3:] IF regexp_full_match(f, {NUMBER_REGEX}) AND isfinite(TRY_CAST(f AS DOUBLE))]) < 24
            THEN 'bad_reading' END AS reason
    FROM fielded),
datagrams AS (
    SELECT *, if(reason IS NULL, TRY_CAST(fields[1] AS BIGINT), NULL) AS unit_id,
           if(reason IS NULL, TRY_CAST(fields[2] AS BIGINT), NULL) AS cycle
    FROM judged),
lines AS (
    SELECT datagram_id, source, sent_at, unit_id, cycle, TRY_CAST(fields[3:] AS DOUBLE[]) AS readings
    FROM datagrams WHERE reason IS NULL)"""

_BURST_MEMBERS_CTES = f"""{PARSED_FEED_CTES},
neighboured AS (
    SELECT *, coalesce(lag(is_marker) OVER w OR epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER w > 3e6, true) AS opens,
           lead(is_marker) OVER w AND lead(epoch_us(sent_at)) OVER w - epoch_us(sent_at) <= 3e6 AS meets_marker
    FROM datagrams WINDOW w AS (PARTITION BY source ORDER BY sent_at, datagram_id)),
members AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY source ORDER BY sent_at, datagram_id))::BIGINT AS burst_no
    FROM neighboured WHERE NOT is_marker)"""

TELEMETRY_QUARANTINE = f"""
WITH {PARSED_FEED_CTES}
SELECT datagram_id, source, payload, len(fields)::INT AS n_fields, reason
FROM datagrams WHERE reason IS NOT NULL AND NOT is_marker"""

LAND_TELEMETRY_STREAM = f"WITH {PARSED_FEED_CTES} SELECT * FROM lines"

UPSERT_TELEMETRY_STREAM = f"""
WITH {PARSED_FEED_CTES},
arrivals AS (
    SELECT unit_id, cycle, datagram_id, readings FROM lines
    UNION ALL SELECT unit_id, cycle, NULL, [{FINITE_READINGS}] FROM telemetry)
SELECT * FROM arrivals
QUALIFY row_number() OVER (PARTITION BY unit_id, cycle ORDER BY datagram_id DESC NULLS LAST) = 1"""

UNIT_RUNS = f"""
WITH {PARSED_FEED_CTES},
changes AS (
    SELECT *, unit_id IS DISTINCT FROM lag(unit_id) OVER (PARTITION BY source ORDER BY datagram_id) AS opens
    FROM lines),
runs AS (SELECT *, (sum(opens::INT) OVER (PARTITION BY source ORDER BY datagram_id))::BIGINT AS run_no FROM changes)
SELECT source, run_no, unit_id, min(datagram_id) AS first_datagram_id, max(datagram_id) AS last_datagram_id,
       count(*) AS n_lines
FROM runs GROUP BY ALL"""

IDLE_BURSTS = f"""
WITH {_BURST_MEMBERS_CTES}
SELECT source, burst_no, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS n_datagrams,
       count(unit_id) AS n_lines, count(DISTINCT unit_id) AS n_units,
       if(bool_or(meets_marker), 'marker', 'silence') AS closed_by
FROM members GROUP BY ALL"""

IDLE_BURSTS_STREAM = f"""
WITH {_BURST_MEMBERS_CTES}
SELECT source, first(datagram_id ORDER BY sent_at, datagram_id) AS first_datagram_id, min(sent_at) AS started_at,
       max(sent_at) AS ended_at, count(*) AS n_datagrams
FROM members GROUP BY source, burst_no"""

FEED_PACKET_LOSS = f"""
WITH {PARSED_FEED_CTES},
units AS (
    SELECT source, unit_id, count(DISTINCT cycle) AS received, max(cycle) AS expected
    FROM lines WHERE cycle >= 1 GROUP BY ALL)
SELECT source, count(*) AS n_units, sum(received)::BIGINT AS n_received, sum(expected)::BIGINT AS n_expected,
       (sum(expected) - sum(received)) / sum(expected) AS loss_share
FROM units GROUP BY source"""

ROLLING_TRAINING_SETS = f"""
WITH {_BURST_MEMBERS_CTES},
steps AS (
    SELECT source, burst_no, max(sent_at) AS ended_at, row_number() OVER (ORDER BY max((sent_at, datagram_id))) AS step
    FROM members GROUP BY source, burst_no HAVING count(unit_id) > 0),
history AS (
    SELECT unit_id, cycle, 0 AS step FROM telemetry QUALIFY dense_rank() OVER (ORDER BY unit_id) <= 35
    UNION ALL SELECT unit_id, cycle, step FROM members JOIN steps USING (source, burst_no) WHERE unit_id IS NOT NULL),
sets AS (
    SELECT s.step, s.source, s.ended_at, h.unit_id, count(DISTINCT h.cycle) AS n_cycles
    FROM steps s JOIN history h ON h.step <= s.step GROUP BY s.step, s.source, s.ended_at, h.unit_id
    QUALIFY row_number() OVER (PARTITION BY s.step ORDER BY h.unit_id DESC) <= 35)
SELECT step, source, ended_at, count(*)::INT AS n_units, min(unit_id) AS lowest_unit, max(unit_id) AS highest_unit,
       sum(n_cycles)::BIGINT AS n_rows
FROM sets GROUP BY ALL"""
