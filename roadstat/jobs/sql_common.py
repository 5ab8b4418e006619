"""Shared DuckDB SQL fragments that restate the warehouse rules.

The jobs' reference SQL is written for DuckDB over the raw tables registered
as views under their table names.  These common table expressions state the
typing, current-count, geography, report-parsing and weather-period rules
once; each job module composes its own statements from them and the tests
compare every job with its statement.
"""

# Typed count rows with their reject reason.
TYPED_COUNTS_CTE = r"""
typed AS (
  SELECT
    count_point_id,
    CASE WHEN regexp_full_match(count_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
         THEN try_strptime(substr(count_date, 1, 10), '%Y-%m-%d')::DATE END AS count_date,
    CASE WHEN regexp_full_match(hour, '\s*[0-9]{1,2}\s*')
          AND TRY_CAST(regexp_replace(hour, '\s', '', 'g') AS INTEGER) BETWEEN 0 AND 23
         THEN TRY_CAST(regexp_replace(hour, '\s', '', 'g') AS INTEGER) END AS hour,
    local_authoirty_ons_code AS local_authority_ons_code,
    road_name, road_category, road_type, direction_of_travel,
    CASE WHEN regexp_full_match(pedal_cycles, '-?[0-9]+') THEN TRY_CAST(pedal_cycles AS BIGINT) END AS pedal_cycles,
    CASE WHEN regexp_full_match(two_wheeled_motor_vehicles, '-?[0-9]+') THEN TRY_CAST(two_wheeled_motor_vehicles AS BIGINT) END AS two_wheeled_motor_vehicles,
    CASE WHEN regexp_full_match(cars_and_taxis, '-?[0-9]+') THEN TRY_CAST(cars_and_taxis AS BIGINT) END AS cars_and_taxis,
    CASE WHEN regexp_full_match(buses_and_coaches, '-?[0-9]+') THEN TRY_CAST(buses_and_coaches AS BIGINT) END AS buses_and_coaches,
    CASE WHEN regexp_full_match(lgvs, '-?[0-9]+') THEN TRY_CAST(lgvs AS BIGINT) END AS lgvs,
    CASE WHEN regexp_full_match(all_hgvs, '-?[0-9]+') THEN TRY_CAST(all_hgvs AS BIGINT) END AS all_hgvs,
    CASE WHEN regexp_full_match(all_motor_vehicles, '-?[0-9]+') THEN TRY_CAST(all_motor_vehicles AS BIGINT) END AS all_motor_vehicles,
    source_file, loaded_at
  FROM traffic_counts
),
typed_counts AS (
  SELECT
    count_point_id, count_date, hour,
    CAST(count_date AS TIMESTAMP) + hour * INTERVAL 1 HOUR AS count_ts,
    local_authority_ons_code, road_name, road_category, road_type, direction_of_travel,
    pedal_cycles, two_wheeled_motor_vehicles, cars_and_taxis, buses_and_coaches, lgvs,
    all_hgvs, all_motor_vehicles, source_file, loaded_at,
    CASE WHEN count_date IS NULL THEN 'bad_date'
         WHEN hour IS NULL THEN 'bad_hour'
         WHEN local_authority_ons_code IS NULL THEN 'no_authority'
         WHEN road_category IS NULL THEN 'no_category'
         WHEN direction_of_travel IS NULL THEN 'no_direction' END AS reject_reason
  FROM typed
)"""

# Current counts: the latest delivery of every counted hour.
CURRENT_COUNTS_CTE = r"""
current_counts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY count_point_id, count_date, hour, direction_of_travel
      ORDER BY loaded_at DESC, source_file DESC, count_ts DESC, local_authority_ons_code DESC,
               road_name DESC, road_category DESC, road_type DESC, pedal_cycles DESC,
               two_wheeled_motor_vehicles DESC, cars_and_taxis DESC, buses_and_coaches DESC,
               lgvs DESC, all_hgvs DESC, all_motor_vehicles DESC) AS rn
    FROM typed_counts WHERE reject_reason IS NULL
  ) WHERE rn = 1
)"""

# The geography dimension.
DIM_REGIONS_CTE = r"""
dim_regions AS (
  SELECT CAST(a.local_authority_id AS INTEGER) AS region_auth_id,
         CAST(r.region_id AS INTEGER) AS region_id,
         r.region_name, a.local_authority_name, a.local_authority_ons_code
  FROM (SELECT DISTINCT local_authority_id, local_authority_name, local_authority_ons_code, region_ons_code FROM authorities) a
  JOIN (SELECT DISTINCT region_id, region_name, region_ons_code FROM regions) r
    ON a.region_ons_code = r.region_ons_code
)"""

# Parsed weather report lines.
PARSED_REPORTS_CTE = r"""
report_parts AS (
  SELECT value,
    substr(value, instr(value, 'of ') + 3) AS code_rest, instr(value, 'of ') AS code_at,
    substr(value, instr(value, ' on ') + 4) AS date_rest, instr(value, ' on ') AS date_at,
    substr(value, instr(value, 'at ') + 3) AS time_rest, instr(value, 'at ') AS time_at,
    substr(value, instr(value, 'reported: ') + 10) AS cond_rest, instr(value, 'reported: ') AS cond_at
  FROM weather_reports
),
report_fields AS (
  SELECT value,
    CASE WHEN code_at > 0 AND instr(code_rest, ' on') > 1 THEN substr(code_rest, 1, instr(code_rest, ' on') - 1) END AS local_authority_ons_code,
    CASE WHEN date_at > 0 AND instr(date_rest, ' at') > 1 THEN substr(date_rest, 1, instr(date_rest, ' at') - 1) END AS date_text,
    CASE WHEN time_at > 0 AND instr(time_rest, ' the') > 1 THEN substr(time_rest, 1, instr(time_rest, ' the') - 1) END AS time_text,
    CASE WHEN cond_at > 0 THEN NULLIF(regexp_replace(cond_rest, '\r$', ''), '') END AS condition
  FROM report_parts
),
parsed_reports AS (
  SELECT * EXCLUDE (value),
    CASE WHEN regexp_full_match(date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
          AND regexp_full_match(time_text, '([01][0-9]|2[0-3]):[0-5][0-9]')
         THEN try_strptime(date_text || ' ' || time_text, '%d/%m/%Y %H:%M') END AS reported_at
  FROM report_fields
),
known_reports AS (
  SELECT p.*, d.region_auth_id FROM parsed_reports p
  JOIN dim_regions d ON p.local_authority_ons_code = d.local_authority_ons_code
  WHERE p.reported_at IS NOT NULL
)"""

# Reports collapsed to one per authority and clock hour, and their periods.
WEATHER_PERIODS_CTE = r"""
report_hours AS (
  SELECT local_authority_ons_code, region_auth_id, date_trunc('hour', reported_at) AS hour_start,
         count(*) AS report_count, min(reported_at) AS first_reported_at
  FROM known_reports GROUP BY ALL
),
condition_counts AS (
  SELECT region_auth_id, date_trunc('hour', reported_at) AS hour_start, condition, count(*) AS lines
  FROM known_reports WHERE condition IS NOT NULL GROUP BY ALL
),
hour_conditions AS (
  SELECT region_auth_id, hour_start, condition FROM (
    SELECT *, row_number() OVER (PARTITION BY region_auth_id, hour_start ORDER BY lines DESC, condition ASC) AS rn
    FROM condition_counts
  ) WHERE rn = 1
),
dominant AS (
  SELECT h.*, c.condition FROM report_hours h
  LEFT JOIN hour_conditions c USING (region_auth_id, hour_start)
),
linked_hours AS (
  SELECT region_auth_id, condition, first_reported_at AS reported_at,
         lag(first_reported_at) OVER (PARTITION BY region_auth_id ORDER BY first_reported_at) AS prev_at,
         lead(first_reported_at) OVER (PARTITION BY region_auth_id ORDER BY first_reported_at) AS next_at
  FROM dominant
),
dim_weather AS (
  SELECT strftime(reported_at, '%Y%m%d%H') || CAST(region_auth_id AS VARCHAR) AS weather_id,
         condition,
         CASE WHEN prev_at IS NULL THEN reported_at
              ELSE make_timestamp(epoch_us(prev_at) + (epoch_us(reported_at) - epoch_us(prev_at)) // 2) END AS from_date,
         CASE WHEN next_at IS NULL THEN reported_at
              ELSE make_timestamp(epoch_us(reported_at) + (epoch_us(next_at) - epoch_us(reported_at)) // 2) END AS to_date,
         region_auth_id, reported_at
  FROM linked_hours
)"""

# Accepted counts of known authorities, each with its containing period.
MATCHED_COUNTS_CTE = r"""
source_counts AS (
  SELECT t.*, d.region_auth_id,
         CAST(strftime(t.count_date, '%Y%m%d') || CAST(t.hour AS VARCHAR) AS BIGINT) AS timestamp_id
  FROM typed_counts t JOIN dim_regions d ON t.local_authority_ons_code = d.local_authority_ons_code
  WHERE t.reject_reason IS NULL
),
matched_counts AS (
  SELECT s.*, w.weather_id, w.condition
  FROM source_counts s LEFT JOIN dim_weather w
    ON s.region_auth_id = w.region_auth_id AND w.from_date <= s.count_ts
   AND (s.count_ts < w.to_date OR s.count_ts = w.reported_at)
)"""


# Road, direction and time dimensions over all count rows.
MEMBER_DIMS_CTE = r"""
dim_road AS (
  SELECT road_category, road_type,
         CAST(row_number() OVER (ORDER BY road_category ASC NULLS FIRST, road_type ASC NULLS FIRST) - 1 AS INTEGER) AS road_id
  FROM (SELECT DISTINCT road_category, road_type FROM traffic_counts)
),
dim_directions AS (
  SELECT direction_of_travel,
         CAST(row_number() OVER (ORDER BY direction_of_travel ASC NULLS FIRST) AS INTEGER) AS direction_id
  FROM (SELECT DISTINCT direction_of_travel FROM traffic_counts)
),
dim_time AS (
  SELECT CAST(strftime(d, '%Y%m%d') || CAST(h AS VARCHAR) AS BIGINT) AS timestamp_id,
         year(d) AS year, month(d) AS month, day(d) AS day, h AS hour
  FROM (SELECT DISTINCT
          CASE WHEN count_date IS NOT NULL AND hour IS NOT NULL THEN count_date END AS d,
          CASE WHEN count_date IS NOT NULL AND hour IS NOT NULL THEN hour END AS h
        FROM typed_counts)
)"""

# The fact table under the interval rule.
FACT_CTE = r"""
fact AS (
  SELECT m.region_auth_id, r.road_id, m.weather_id, d.direction_id, m.timestamp_id,
         CAST(sum(m.pedal_cycles) AS BIGINT) AS sum_pedal_cycles,
         CAST(sum(m.two_wheeled_motor_vehicles) AS BIGINT) AS sum_two_wheeled_motor_vehicles,
         CAST(sum(m.cars_and_taxis) AS BIGINT) AS sum_cars_and_taxis,
         CAST(sum(m.buses_and_coaches) AS BIGINT) AS sum_buses_and_coaches,
         CAST(sum(m.lgvs) AS BIGINT) AS sum_lgvs,
         CAST(sum(m.all_hgvs) AS BIGINT) AS sum_hgvs,
         CAST(sum(m.all_motor_vehicles) AS BIGINT) AS sum_all_motor_vehicles,
         CAST(sum(m.all_motor_vehicles) + sum(m.pedal_cycles) AS BIGINT) AS sum_all_vehicles,
         CAST(year(m.count_date) * 100 + month(m.count_date) AS INTEGER) AS month_key
  FROM matched_counts m
  JOIN dim_road r ON m.road_category IS NOT DISTINCT FROM r.road_category
                 AND m.road_type IS NOT DISTINCT FROM r.road_type
  JOIN dim_directions d ON m.direction_of_travel = d.direction_of_travel
  GROUP BY m.region_auth_id, r.road_id, m.weather_id, d.direction_id, m.timestamp_id, month_key
)"""

# Weather periods and fact under the original end-hour rule.
END_HOUR_CTE = r"""
linked_reports AS (
  SELECT region_auth_id, condition, reported_at,
         lag(reported_at) OVER w AS prev_at, lead(reported_at) OVER w AS next_at
  FROM known_reports
  WINDOW w AS (PARTITION BY region_auth_id ORDER BY reported_at ASC, condition ASC NULLS FIRST)
),
dim_weather_end_hour AS (
  SELECT strftime(reported_at, '%Y%m%d%H') || CAST(region_auth_id AS VARCHAR) AS weather_id,
         condition,
         CASE WHEN prev_at IS NULL THEN reported_at
              ELSE CAST(CAST(prev_at AS DATE) + CAST(floor(date_diff('day', CAST(prev_at AS DATE), CAST(reported_at AS DATE)) / 2) AS INTEGER) AS TIMESTAMP) END AS from_date,
         CASE WHEN next_at IS NULL THEN reported_at
              ELSE CAST(CAST(reported_at AS DATE) + CAST(floor(date_diff('day', CAST(reported_at AS DATE), CAST(next_at AS DATE)) / 2) AS INTEGER) AS TIMESTAMP) END AS to_date
  FROM linked_reports
),
end_hour_counts AS (
  SELECT s.*, w.weather_id, w.condition
  FROM source_counts s LEFT JOIN dim_weather_end_hour w
    ON CAST(w.to_date AS DATE) = s.count_date AND hour(w.to_date) = s.hour
),
fact_end_hour AS (
  SELECT m.region_auth_id, r.road_id, m.weather_id, d.direction_id, m.timestamp_id,
         CAST(sum(m.pedal_cycles) AS BIGINT) AS sum_pedal_cycles,
         CAST(sum(m.two_wheeled_motor_vehicles) AS BIGINT) AS sum_two_wheeled_motor_vehicles,
         CAST(sum(m.cars_and_taxis) AS BIGINT) AS sum_cars_and_taxis,
         CAST(sum(m.buses_and_coaches) AS BIGINT) AS sum_buses_and_coaches,
         CAST(sum(m.lgvs) AS BIGINT) AS sum_lgvs,
         CAST(sum(m.all_hgvs) AS BIGINT) AS sum_hgvs,
         CAST(sum(m.all_motor_vehicles) AS BIGINT) AS sum_all_motor_vehicles,
         CAST(sum(m.all_motor_vehicles) + sum(m.pedal_cycles) AS BIGINT) AS sum_all_vehicles,
         CAST(year(m.count_date) * 100 + month(m.count_date) AS INTEGER) AS month_key
  FROM end_hour_counts m
  JOIN dim_road r ON m.road_category IS NOT DISTINCT FROM r.road_category
                 AND m.road_type IS NOT DISTINCT FROM r.road_type
  JOIN dim_directions d ON m.direction_of_travel = d.direction_of_travel
  GROUP BY m.region_auth_id, r.road_id, m.weather_id, d.direction_id, m.timestamp_id, month_key
)"""

# Every fragment in dependency order, for statements over the warehouse.
WAREHOUSE_CTES = (
    TYPED_COUNTS_CTE,
    DIM_REGIONS_CTE,
    PARSED_REPORTS_CTE,
    WEATHER_PERIODS_CTE,
    MATCHED_COUNTS_CTE,
    MEMBER_DIMS_CTE,
    FACT_CTE,
)

def with_ctes(*ctes: str) -> str:
    """``WITH`` followed by the given fragments."""
    return "WITH " + ",\n".join(c.strip() for c in ctes)
