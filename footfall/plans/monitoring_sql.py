"""DuckDB statements that state the monitoring jobs' results over the raw tables."""

from footfall.plans.feeds_sql import FLATTEN_WEATHER_FORECASTS_SQL, HOLIDAY_CTE, STATION_DAYS_CTE, VENUE_DISRUPTIONS_DAILY_SQL
from footfall.plans.planning_sql import PLAN_CTE
from footfall.plans.sqlparts import combine
from footfall.plans.tickets_sql import CLEAN_SCANS_CTE, ENTRANCE_CTE

ATTENDANCE_COMPLETENESS_SQL = "WITH" + CLEAN_SCANS_CTE.replace("SELECT DISTINCT", "SELECT loaded_at,") + """,
once AS (
  SELECT scan_id, venue_id, visit_date, hour, segment, visitors, date_diff('day', visit_date, CAST(min(loaded_at) AS DATE)) AS delay
  FROM clean WHERE segment IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT venue_id, CAST(date_trunc('month', visit_date) AS DATE) AS month_start, CAST(sum(visitors) AS BIGINT) AS visitors,
       coalesce(sum(visitors) FILTER (delay <= 1), 0) / nullif(sum(visitors), 0) AS share_1,
       coalesce(sum(visitors) FILTER (delay <= 7), 0) / nullif(sum(visitors), 0) AS share_7,
       coalesce(sum(visitors) FILTER (delay <= 30), 0) / nullif(sum(visitors), 0) AS share_30,
       coalesce(sum(visitors) FILTER (delay <= 90), 0) / nullif(sum(visitors), 0) AS share_90,
       CAST(max(delay) AS INTEGER) AS max_delay
FROM once GROUP BY 1, 2"""

RECONCILE_ATTENDANCE_SOURCES_SQL = combine(ENTRANCE_CTE, PLAN_CTE) + """,
last_file AS (SELECT venue_id, plan_date, max(source_file) AS source_file FROM plan GROUP BY 1, 2),
sheets AS (
  SELECT venue_id, plan_date AS visit_date, max(act_total) AS sheet_total
  FROM plan JOIN last_file USING (venue_id, plan_date, source_file) GROUP BY 1, 2
)
SELECT venue_id, visit_date, e.total_visitors AS scan_total, s.sheet_total, e.total_visitors - s.sheet_total AS difference,
       CASE WHEN e.total_visitors IS NULL AND s.sheet_total IS NULL THEN 'no_data' WHEN e.total_visitors IS NULL THEN 'no_scans'
            WHEN s.sheet_total IS NULL THEN 'no_sheet' WHEN e.total_visitors = s.sheet_total THEN 'equal'
            WHEN e.total_visitors > s.sheet_total THEN 'scans_higher' ELSE 'scans_lower' END AS status
FROM entrance e FULL JOIN sheets s USING (venue_id, visit_date)"""

WEATHER_FORECAST_ACCURACY_SQL = STATION_DAYS_CTE + """,
forecasts AS (""" + FLATTEN_WEATHER_FORECASTS_SQL + """),
pairs AS (
  SELECT f.station_id, CAST(date_diff('day', CAST(fetched_at AS DATE), forecast_date) AS INTEGER) AS lead_days,
         avgtemp_c, totalprecip_mm, tg / 10.0 AS temp, rh / 10.0 AS rain
  FROM forecasts f JOIN wdays w ON w.station_id = f.station_id AND w.obs_date = f.forecast_date
)
SELECT station_id, lead_days, count(avgtemp_c - temp) AS temp_pairs, avg(abs(avgtemp_c - temp)) AS temp_mae,
       avg(avgtemp_c - temp) AS temp_bias, count(totalprecip_mm - rain) AS precip_pairs,
       avg(abs(totalprecip_mm - rain)) AS precip_mae,
       avg(CASE WHEN (avgtemp_c > 15 AND totalprecip_mm < 1) = (temp > 15 AND rain < 1) THEN 1.0 ELSE 0.0 END)
         FILTER (avgtemp_c + temp + totalprecip_mm + rain IS NOT NULL) AS good_weather_agreement
FROM pairs WHERE lead_days >= 0 GROUP BY 1, 2 HAVING temp_pairs + precip_pairs > 0"""

STAFFING_CALIBRATION_SQL = PLAN_CTE + """,
levels AS (SELECT unnest(['Gesloten', 'Gesloten maandag', 'A min', 'A', 'B', 'C', 'D']) AS level, unnest(range(7)) AS code),
typed AS (SELECT *, coalesce(lower(trim(status)) = 'open', false) AS opened FROM parsed WHERE plan_date IS NOT NULL),
one AS (
  SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY venue_id, plan_date ORDER BY source_file ASC NULLS LAST, opened DESC,
    trim(staffing_level) ASC NULLS LAST, fc_staffing_level ASC NULLS LAST) = 1
)
SELECT venue_id, CASE WHEN month(plan_date) IN (12, 1, 2) THEN 'winter' WHEN month(plan_date) < 6 THEN 'spring'
                      WHEN month(plan_date) < 9 THEN 'summer' ELSE 'autumn' END AS season, p.level AS predicted_level, count(*) AS days,
       avg(CAST(a.code > p.code AS INTEGER)) AS higher_share, avg(CAST(a.code = p.code AS INTEGER)) AS equal_share,
       avg(CAST(a.code < p.code AS INTEGER)) AS lower_share
FROM one JOIN levels a ON a.level = trim(staffing_level) JOIN levels p ON p.level = trim(fc_staffing_level)
WHERE opened AND a.code >= 2 GROUP BY 1, 2, 3"""

FIRST_FILE_CTE = PLAN_CTE + """,
first_file AS (SELECT venue_id, plan_date, min(source_file) AS source_file FROM plan GROUP BY 1, 2),
planned AS (
  SELECT venue_id, plan_date, min(fc_rec_nl) AS fc_rec_nl, min(fc_rec_foreign) AS fc_rec_foreign, min(fc_schools) AS fc_schools,
         min(fc_student) AS fc_student, min(fc_extern) AS fc_extern, min(fc_total) AS fc_total
  FROM plan JOIN first_file USING (venue_id, plan_date, source_file) GROUP BY 1, 2
)"""

CAPACITY_OUTLOOK_SQL = combine(FIRST_FILE_CTE, STATION_DAYS_CTE) + """,
used AS (
  SELECT p.venue_id, p.plan_date, p.fc_total, CASE WHEN v.capacity > 0 THEN p.fc_total / v.capacity END AS capacity_use,
         coalesce(w.mean_temp_c > 15 AND w.precipitation_mm < 1, false) AS good
  FROM planned p JOIN venues v USING (venue_id)
  LEFT JOIN weather w ON w.station_id = v.weather_station_id AND w.obs_date = p.plan_date
)
SELECT venue_id, plan_date, fc_total, capacity_use, CASE WHEN capacity_use > 0.8 THEN 1 ELSE 0 END AS high_capacity_day,
       CASE WHEN capacity_use < 0.3 THEN 1 ELSE 0 END AS low_capacity_day,
       CASE WHEN capacity_use > 0.8 AND good THEN 1 ELSE 0 END AS high_visitors_good_weather,
       CAST(DATE '2025-04-30' - plan_date AS INTEGER) AS days_from_as_of
FROM used"""

PLANNED_DEMAND_HISTORY_SQL = FIRST_FILE_CTE + """,
long AS (
  SELECT venue_id, plan_date, unnest(['fc_rec_nl', 'fc_rec_foreign', 'fc_schools', 'fc_student', 'fc_extern', 'fc_total']) AS series,
         unnest([fc_rec_nl, fc_rec_foreign, fc_schools, fc_student, fc_extern, fc_total]) AS forecast
  FROM planned
),
before AS (
  SELECT a.venue_id, a.plan_date, a.series, any_value(a.forecast) AS forecast,
""" + "".join(f"         max(b.forecast) FILTER (a.plan_date - b.plan_date = {k}) AS lag_{k},\n" for k in (1, 7, 14)) + ",\n".join(
    f"         {f}(b.forecast) FILTER (a.plan_date - b.plan_date <= {w}) AS {n}_{w}"
    for w in (7, 14, 30) for n, f in (("mean", "avg"), ("std", "stddev_samp"), ("max", "max"))) + """
  FROM long a LEFT JOIN long b ON b.venue_id = a.venue_id AND b.series = a.series AND a.plan_date - b.plan_date BETWEEN 1 AND 30
  GROUP BY 1, 2, 3
)
SELECT * FROM before"""

DEMAND_DRIVER_UPLIFT_SQL = combine(ENTRANCE_CTE, PLAN_CTE, STATION_DAYS_CTE, HOLIDAY_CTE, "WITH rail AS (" + VENUE_DISRUPTIONS_DAILY_SQL + ")") + """,
days AS (
  SELECT e.venue_id, e.visit_date, e.total_visitors AS n, h.public_holiday = 1 AS public_holiday, h.school_holiday = 1 AS school_holiday,
         EXISTS (SELECT 1 FROM plan p WHERE p.venue_id = e.venue_id AND p.plan_date = e.visit_date AND p.has_event = 1) AS event,
         coalesce(w.mean_temp_c > 15 AND w.precipitation_mm < 1, false) AS good_weather,
         coalesce(w.mean_temp_c < 10 OR w.precipitation_mm > 5, false) AS bad_weather,
         EXISTS (SELECT 1 FROM rail r WHERE r.venue_id = e.venue_id AND r.disruption_date = e.visit_date) AS rail_disruption
  FROM entrance e JOIN venue_flags h ON h.venue_id = e.venue_id AND h.cal_date = e.visit_date JOIN venues v ON v.venue_id = e.venue_id
  LEFT JOIN weather w ON w.station_id = v.weather_station_id AND w.obs_date = e.visit_date
  WHERE e.total_visitors > 0
),
long AS (
  SELECT venue_id, visit_date, n,
         unnest(['public_holiday', 'school_holiday', 'event', 'good_weather', 'bad_weather', 'rail_disruption']) AS driver,
         unnest([public_holiday, school_holiday, event, good_weather, bad_weather, rail_disruption]) AS present
  FROM days
),
compared AS (
  SELECT a.venue_id, a.driver, a.visit_date, any_value(a.n) AS n, avg(b.n) AS expected
  FROM long a JOIN long b ON b.venue_id = a.venue_id AND b.driver = a.driver AND NOT b.present
    AND month(b.visit_date) = month(a.visit_date) AND isodow(b.visit_date) = isodow(a.visit_date)
  WHERE a.present GROUP BY 1, 2, 3
)
SELECT venue_id, driver, count(*) AS driver_days, avg(n) AS mean_visitors, avg(expected) AS expected_visitors,
       100 * (avg(n) / avg(expected) - 1) AS uplift_pct
FROM compared GROUP BY 1, 2"""

MODEL_DRIFT_REPORT_SQL = combine(ENTRANCE_CTE, STATION_DAYS_CTE) + """,
parts AS (
  SELECT *, row_number() OVER (PARTITION BY venue_id ORDER BY visit_date) > floor(0.8 * count(*) OVER (PARTITION BY venue_id)) AS recent
  FROM entrance
),
same_months AS (
  SELECT p.* FROM parts p
  WHERE EXISTS (SELECT 1 FROM parts r WHERE r.recent AND r.venue_id = p.venue_id AND month(r.visit_date) = month(p.visit_date))
),
features AS (
  SELECT m.venue_id, recent, unnest(['rec_nl', 'rec_foreign', 'po', 'vo', 'student', 'extern', 'total_visitors', 'mean_temp_c',
                                     'precipitation_mm', 'sunshine_hours']) AS feature,
         unnest([rec_nl, rec_foreign, po, vo, student, extern, total_visitors, mean_temp_c, precipitation_mm,
                 sunshine_hours]::DOUBLE[]) AS value
  FROM same_months m JOIN venues v USING (venue_id)
  LEFT JOIN weather w ON w.station_id = v.weather_station_id AND w.obs_date = m.visit_date
),
known AS (SELECT * FROM features WHERE value IS NOT NULL),
trained AS (
  SELECT venue_id, feature, list_sort(list(value) FILTER (NOT recent)) AS v, count(*) FILTER (NOT recent) AS m,
         count(*) FILTER (recent) AS n
  FROM known GROUP BY 1, 2
),
edges AS (
  SELECT *, list_distinct(list_transform(range(1, 10), lambda k: v[CAST((k * m + 9) // 10 AS BIGINT)])) AS edge
  FROM trained WHERE m > 0 AND n > 0
),
bins AS (
  SELECT venue_id, feature, m, n, len(list_filter(edge, lambda e: e < value)) AS bin,
         greatest(count(*) FILTER (NOT recent) / m, 0.0001) AS p, greatest(count(*) FILTER (recent) / n, 0.0001) AS q
  FROM known JOIN edges USING (venue_id, feature) GROUP BY 1, 2, 3, 4, 5
)
SELECT venue_id, feature, m AS train_days, n AS recent_days, sum((q - p) * ln(q / p)) AS psi, sum((q - p) * ln(q / p)) > 0.2 AS drifted
FROM bins GROUP BY 1, 2, 3, 4"""
