"""Reusable DuckDB SQL fragments that implement the cleaning rules for the queries."""

from __future__ import annotations

TRANSMITTAL_TYPES = (1, 2, 90, 95, 98, 99, 97, 96, 92)


def direction(code_expr: str, priority: str = "NB SB EB WB") -> str:
    """Return SQL that extracts the direction from a plaza or lane code."""
    cases = " ".join(
        f"WHEN contains({code_expr}, '{name}') THEN '{name}'"
        for name in priority.split()
    )
    return f"CASE {cases} ELSE 'NA' END"


def try_cast_integer(expr: str, data_type: str = "BIGINT") -> str:
    """Return SQL that casts a string to an integer, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *')
        THEN TRY_CAST(trim({expr}) AS {data_type}) END"""


def count(expr: str) -> str:
    """Return SQL that parses an integer with optional thousands separators, or null if invalid."""
    return try_cast_integer(f"replace({expr}, ',', '')")


def date(expr: str) -> str:
    """Return SQL that parses an `MM/dd/yyyy` string as a date, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d\d/\d\d/\d\d\d\d') AND {expr}[7:] <> '0000'
        THEN try_strptime({expr}, '%m/%d/%Y')::DATE END"""


def hour_grid(table: str) -> str:
    """Return SQL for a zero-filled hourly grid from a table of `series`, `date`, `hour` and `n`."""
    return f"""
    SELECT series, date, hour, date + to_hours(hour) AS ts, coalesce(n, 0)::BIGINT AS n
    FROM (SELECT *, unnest((SELECT list(DISTINCT hour) FROM {table})) AS hour
          FROM ({series_dates(table)}))
    LEFT JOIN {table} USING (series, date, hour)"""


def series_dates(table: str) -> str:
    """Return SQL for a date spine per `series`, covering the table's full date range."""
    return f"""
    SELECT series, unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 DAY)
                           FROM {table}))::DATE AS date
    FROM (SELECT DISTINCT series FROM {table})"""


def hour_runs(table: str, check_name: str, min_hours: int, extra_aggs: str = "") -> str:
    """Return SQL for one alert per run of `min_hours` or more consecutive hours in a series.

    `table` must have `series` and `ts` columns.
    """
    return f"""
    SELECT '{check_name}' AS check_name, series::VARCHAR AS series, min(ts) AS start_ts,
           max(ts) AS end_ts, count(*) AS buckets {extra_aggs}
    FROM (SELECT *, sum(opens) OVER (PARTITION BY series ORDER BY ts) AS run
          FROM (SELECT *, (lag(ts) OVER (PARTITION BY series ORDER BY ts)
                           IS DISTINCT FROM ts - INTERVAL 1 HOUR)::INT AS opens FROM {table}))
    GROUP BY series, run HAVING count(*) >= {min_hours}"""


TRIPS = f"""
first_rows AS (
    SELECT * FROM trip_details
    QUALIFY row_ord = min(row_ord) OVER (PARTITION BY source_file, trip_id)),
trips AS (
    SELECT *, entry_time::DATE AS date, hour(entry_time)::INT AS hour,
           {direction("plaza")} AS direction,
           coalesce(regexp_matches(tag_status, '[vVmM]'), false) AS valid_tag,
           trip_id IS DISTINCT FROM 0 AS counted
    FROM first_rows WHERE entry_time IS NOT NULL AND filter_type IN (0, 71, 73, 96, 98))"""

TRIP_HOURS = f"""{TRIPS},
trip_counts AS (
    SELECT trip_def_id AS series, date, hour, count(*) FILTER (counted) AS n,
           coalesce(sum(fare), 0) AS revenue
    FROM trips WHERE trip_def_id IS NOT NULL GROUP BY ALL),
trip_hours AS ({hour_grid("trip_counts")})"""

TRANSACTIONS = f"""
passages AS (
    SELECT *, trx_time::DATE AS date, hour(trx_time)::INT AS hour,
           {direction("csc_lane")} AS direction,
           trx_type IN ('AVI', 'HOV') AS tag_read,
           CASE WHEN contains(trx_type, 'IMG') THEN trx_type ELSE 'AVI' END AS read_class,
           CASE WHEN fwd_axles < 2 THEN 2 WHEN fwd_axles > 6 THEN 6 ELSE fwd_axles END AS axles,
           {try_cast_integer("trip_ref")} AS trip_id, trip_id IS NOT NULL AS built,
           hour(trx_time) BETWEEN 6 AND 18 AS tolling_hour
    FROM lane_transactions
    WHERE lane IS NOT NULL AND trx_time IS NOT NULL
      AND upper(trx_type) NOT IN ('BUF', 'UNK', 'SPU'))"""

PLATE_READS = f"""
scored AS (
    SELECT *, trx_time::DATE AS date, hour(trx_time)::INT AS hour, {direction("lane")} AS direction,
           coalesce({try_cast_integer("replace(confidence_text, '%', '')")}, 0) AS score,
           score >= 90 AS passed
    FROM ocr_reads),
eligible AS (SELECT * FROM scored WHERE csc = 'Y')"""

_COUNTS_PER_TYPE = " UNION ALL ".join(
    f"""SELECT source_file, row_ord, 'TYPE{code}' AS trx_type, {date("trx_date")} AS date, plaza,
        {count("type96_unsent" if code == 96 else f"type{code}_accept")} AS accepted,
        {0 if code == 96 else count(f"type{code}_prev_accept")} AS prev_accepted
    FROM transmittals WHERE plaza IS NOT NULL"""
    for code in TRANSMITTAL_TYPES
)

TRANSMITTALS = f"""
sent AS (
    SELECT * FROM ({_COUNTS_PER_TYPE}) WHERE date IS NOT NULL
    QUALIFY bool_and(accepted IS NOT NULL AND prev_accepted IS NOT NULL)
            OVER (PARTITION BY source_file, row_ord))"""
