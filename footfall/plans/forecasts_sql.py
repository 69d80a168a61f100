"""DuckDB statements that state the request and demand-history jobs' results over the raw tables."""

from footfall.plans.tickets_sql import ENTRANCE_CTE

# Stand-in forecast (count seven days earlier) with the per-venue time split.
STAND_IN_CTE = ENTRANCE_CTE + """,
split AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY venue_id ORDER BY visit_date)
                      <= floor(count(*) OVER (PARTITION BY venue_id) * 0.8) THEN 'train' ELSE 'test' END AS split
  FROM entrance
),
stand_in AS (
  SELECT l.venue_id, l.visit_date, s.split, t.target,
         CAST(lag(l.visitors, 7) OVER (PARTITION BY l.venue_id, l.segment ORDER BY l.visit_date) AS DOUBLE) AS pred,
         CAST(l.visitors AS DOUBLE) AS actual
  FROM entrance_long l JOIN split s USING (venue_id, visit_date)
  JOIN (VALUES ('Recreatief NL', 'rec_nl'), ('Recreatief Buitenland', 'rec_foreign'), ('PO', 'po'), ('VO', 'vo'),
               ('Student', 'student'), ('Extern', 'extern'), ('Total', 'total_visitors')) t(segment, target)
    ON t.segment = l.segment
),
metrics AS (
  SELECT venue_id, target, split, count(*) AS n_rows, sqrt(avg((pred - actual) * (pred - actual))) AS rmse,
         avg(abs(pred - actual)) AS mae,
         CASE WHEN var_pop(actual) > 0 THEN 1 - sum((pred - actual) * (pred - actual)) / (var_pop(actual) * count(*)) END AS r2
  FROM stand_in WHERE pred IS NOT NULL AND actual IS NOT NULL GROUP BY ALL
),
reqs AS (SELECT DISTINCT ON (request_id) * FROM scenario_requests),
bounds AS (SELECT venue_id, min(visit_date) AS first_date, max(visit_date) AS last_date FROM entrance GROUP BY 1),
segs AS (SELECT * FROM (VALUES ('Recreatief NL', 'rec_nl', 'high'), ('Recreatief Buitenland', 'rec_foreign', 'high'),
                               ('PO', 'po', 'low'), ('VO', 'vo', 'low'), ('Student', 'student', 'medium'),
                               ('Extern', 'extern', 'very_low'), ('Total', 'total_visitors', 'high')) t(segment, target, tier)),
rs AS (SELECT r.request_id, r.venue_id, r.target_date, s.segment, s.target, s.tier FROM reqs r CROSS JOIN segs s),
lags AS (
  SELECT rs.*,
    (SELECT visitors FROM entrance_long h WHERE h.venue_id = rs.venue_id AND h.segment = rs.segment
       AND h.visit_date <= rs.target_date - 1 ORDER BY h.visit_date DESC LIMIT 1) AS asof_lag_1,
    (SELECT visitors FROM entrance_long h WHERE h.venue_id = rs.venue_id AND h.segment = rs.segment
       AND h.visit_date <= rs.target_date - 7 ORDER BY h.visit_date DESC LIMIT 1) AS asof_lag_7,
    (SELECT visitors FROM entrance_long h WHERE h.venue_id = rs.venue_id AND h.segment = rs.segment
       AND h.visit_date <= rs.target_date - 14 ORDER BY h.visit_date DESC LIMIT 1) AS asof_lag_14,
    (SELECT visitors FROM entrance_long h WHERE h.venue_id = rs.venue_id AND h.segment = rs.segment
       AND h.visit_date <= rs.target_date - 28 ORDER BY h.visit_date DESC LIMIT 1) AS asof_lag_28
  FROM rs
),
recency AS (
  SELECT r.request_id, r.venue_id, r.target_date, b.last_date AS last_history_date,
         CAST(r.target_date - b.last_date AS INTEGER) AS gap_days,
         coalesce(r.target_date - b.last_date <= 30, false) AS is_recent
  FROM reqs r LEFT JOIN bounds b USING (venue_id)
),
test_acc AS (SELECT venue_id, target, mae, rmse, r2 FROM metrics WHERE split = 'test'),
err AS (
  SELECT l.request_id, l.segment, l.tier, CAST(l.asof_lag_7 AS DOUBLE) AS point,
         greatest(0.0, l.asof_lag_7 - CASE WHEN rc.is_recent THEN a.mae ELSE 1.5 * a.rmse END) AS lower,
         l.asof_lag_7 + CASE WHEN rc.is_recent THEN a.mae ELSE 1.5 * a.rmse END AS upper
  FROM lags l JOIN test_acc a ON a.venue_id = l.venue_id AND a.target = l.target
  JOIN recency rc USING (request_id)
  WHERE l.asof_lag_7 IS NOT NULL AND l.tier IN ('high', 'medium')
),
cohort_base AS (
  SELECT l.request_id, l.segment, l.tier, l.target, l.venue_id, l.target_date, CAST(l.asof_lag_7 AS DOUBLE) AS p
  FROM lags l WHERE l.asof_lag_7 IS NOT NULL AND l.tier IN ('low', 'very_low')
),
cohort_days AS (
  SELECT c.request_id, c.segment, h.visit_date, CAST(h.visitors AS DOUBLE) AS v,
         month(h.visit_date) = month(c.target_date) AS same_month
  FROM cohort_base c JOIN entrance_long h ON h.venue_id = c.venue_id AND h.segment = c.segment
   AND h.visit_date < c.target_date AND (isodow(h.visit_date) >= 6) = (isodow(c.target_date) >= 6)
),
cohort_stats AS (
  SELECT request_id, segment,
         count(*) FILTER (WHERE same_month) AS mn, avg(v) FILTER (WHERE same_month) AS mmean,
         stddev_samp(v) FILTER (WHERE same_month) AS mstd,
         count(*) AS tn, avg(v) AS tmean, stddev_samp(v) AS tstd
  FROM cohort_days GROUP BY 1, 2
),
cohort AS (
  SELECT request_id, segment,
         CASE WHEN mn >= 5 THEN mn ELSE tn END AS c_n,
         CASE WHEN mn >= 5 THEN mmean ELSE tmean END AS c_mean,
         coalesce(CASE WHEN mn >= 5 THEN mstd ELSE tstd END, 0.0) AS c_std
  FROM cohort_stats
),
blend AS (
  SELECT b.request_id, b.segment, b.tier, b.p,
         CASE WHEN a.r2 IS NULL OR a.r2 < 0 THEN 0.1 WHEN a.r2 < 0.5 THEN 0.3 ELSE 0.5 END AS w,
         coalesce(c.c_n, 0) AS c_n, c.c_mean, c.c_std
  FROM cohort_base b LEFT JOIN test_acc a ON a.venue_id = b.venue_id AND a.target = b.target
  LEFT JOIN cohort c USING (request_id, segment)
),
blended AS (
  SELECT request_id, segment, tier,
         CASE WHEN c_n > 0 THEN w * p + (1 - w) * c_mean ELSE p END AS point, c_n, c_std, p
  FROM blend
),
cohort_ranges AS (
  SELECT request_id, segment, tier, point,
         CASE WHEN c_n > 0 THEN greatest(0.0, point - 1.5 * c_std) ELSE greatest(0.0, 0.5 * p) END AS lower,
         CASE WHEN c_n > 0 THEN point + 1.5 * c_std ELSE 2.0 * p END AS upper
  FROM blended
),
all_ranges AS (SELECT * FROM err UNION ALL SELECT * FROM cohort_ranges),
medians AS (
  SELECT r.request_id, h.segment, median(CAST(h.visitors AS DOUBLE)) AS m
  FROM reqs r JOIN entrance_long h ON h.venue_id = r.venue_id AND h.visit_date < r.target_date
   AND isodow(h.visit_date) = isodow(r.target_date) AND month(h.visit_date) = month(r.target_date)
  GROUP BY 1, 2
),
fallback AS (
  SELECT a.request_id, a.segment, a.tier,
         CASE WHEN a.point < 10 AND m.m > a.point THEN m.m ELSE a.point END AS point,
         CASE WHEN a.point < 10 AND m.m > a.point THEN 0.7 * m.m ELSE a.lower END AS lower,
         CASE WHEN a.point < 10 AND m.m > a.point THEN 1.3 * m.m ELSE a.upper END AS upper,
         coalesce(a.point < 10 AND m.m > a.point, false) AS fallback_used
  FROM all_ranges a LEFT JOIN medians m USING (request_id, segment)
)"""

ATTACH_DEMAND_PREDICTIONS_SQL = ENTRANCE_CTE + """
SELECT venue_id, visit_date,
  CAST(lag(rec_nl, 7) OVER w AS DOUBLE) AS rec_nl_pred, CAST(rec_nl AS DOUBLE) AS rec_nl_actual,
  CAST(lag(rec_foreign, 7) OVER w AS DOUBLE) AS rec_foreign_pred, CAST(rec_foreign AS DOUBLE) AS rec_foreign_actual,
  CAST(lag(po, 7) OVER w AS DOUBLE) AS po_pred, CAST(po AS DOUBLE) AS po_actual,
  CAST(lag(vo, 7) OVER w AS DOUBLE) AS vo_pred, CAST(vo AS DOUBLE) AS vo_actual,
  CAST(lag(student, 7) OVER w AS DOUBLE) AS student_pred, CAST(student AS DOUBLE) AS student_actual,
  CAST(lag(extern, 7) OVER w AS DOUBLE) AS extern_pred, CAST(extern AS DOUBLE) AS extern_actual,
  CAST(lag(total_visitors, 7) OVER w AS DOUBLE) AS total_visitors_pred, CAST(total_visitors AS DOUBLE) AS total_visitors_actual
FROM entrance WINDOW w AS (PARTITION BY venue_id ORDER BY visit_date)"""

REGRESSION_METRICS_SQL = STAND_IN_CTE + """
SELECT venue_id, target, split, n_rows, rmse, mae, r2 FROM metrics"""

SEASONAL_ERROR_METRICS_SQL = STAND_IN_CTE + """,
s AS (
  SELECT *, CASE WHEN month(visit_date) IN (12, 1, 2) THEN 'winter' WHEN month(visit_date) IN (3, 4, 5) THEN 'spring'
                 WHEN month(visit_date) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
            CASE WHEN actual <> 0 THEN abs(pred - actual) / actual END AS ape
  FROM stand_in WHERE target = 'total_visitors' AND split = 'test' AND pred IS NOT NULL AND actual IS NOT NULL
)
SELECT venue_id, season, count(*) AS n_rows, avg(abs(pred - actual)) AS mae,
       CASE WHEN var_pop(actual) > 0 THEN 1 - sum((pred - actual) * (pred - actual)) / (var_pop(actual) * count(*)) END AS r2,
       avg(CASE WHEN ape < 0.1 THEN 1.0 ELSE 0.0 END) AS share_lt10,
       avg(CASE WHEN ape >= 0.1 AND ape < 0.2 THEN 1.0 ELSE 0.0 END) AS share_10_20,
       avg(CASE WHEN ape >= 0.2 AND ape <= 0.3 THEN 1.0 ELSE 0.0 END) AS share_20_30,
       avg(CASE WHEN ape > 0.3 OR ape IS NULL THEN 1.0 ELSE 0.0 END) AS share_gt30
FROM s GROUP BY 1, 2"""

HISTORY_GAP_DAYS_SQL = STAND_IN_CTE + """
SELECT * FROM recency"""

ASOF_DEMAND_LAGS_SQL = STAND_IN_CTE + """
SELECT request_id, segment, asof_lag_1, asof_lag_7, asof_lag_14, asof_lag_28 FROM lags"""

ASOF_SAME_WEEKDAY_SQL = STAND_IN_CTE + """,
v AS (
  SELECT rs.request_id, rs.segment, k.k,
    CASE WHEN rs.target_date - k.k > b.last_date THEN
      (SELECT visitors FROM entrance_long h WHERE h.venue_id = rs.venue_id AND h.segment = rs.segment
         AND isodow(h.visit_date) = isodow(rs.target_date) ORDER BY h.visit_date DESC LIMIT 1)
    ELSE
      (SELECT visitors FROM entrance_long h WHERE h.venue_id = rs.venue_id AND h.segment = rs.segment
         AND h.visit_date <= rs.target_date - k.k ORDER BY h.visit_date DESC LIMIT 1)
    END AS val
  FROM rs LEFT JOIN bounds b USING (venue_id) CROSS JOIN (VALUES (7), (14), (21), (28)) k(k)
)
SELECT request_id, segment, max(val) FILTER (WHERE k = 7) AS sameday_lag_7, avg(val) AS avg_4weeks_sameday
FROM v GROUP BY 1, 2"""

ASOF_ROLLING_WINDOW_SQL = STAND_IN_CTE + """,
e AS (
  SELECT rs.request_id, rs.segment, rs.venue_id, least(b.last_date, rs.target_date - 1) AS end_date
  FROM rs LEFT JOIN bounds b USING (venue_id)
),
win AS (
  SELECT e.request_id, e.segment, w.w, CAST(h.visitors AS DOUBLE) AS v
  FROM e CROSS JOIN (VALUES (7), (14), (30)) w(w)
  LEFT JOIN entrance_long h ON h.venue_id = e.venue_id AND h.segment = e.segment
   AND h.visit_date BETWEEN e.end_date - (w.w - 1) AND e.end_date
),
st AS (
  SELECT request_id, segment, w, avg(v) AS m,
         CASE WHEN count(v) = 1 THEN 0.0 ELSE stddev_samp(v) END AS s
  FROM win GROUP BY ALL
)
SELECT request_id, segment,
  max(m) FILTER (WHERE w = 7) AS asof_mean_7, max(s) FILTER (WHERE w = 7) AS asof_std_7,
  max(m) FILTER (WHERE w = 14) AS asof_mean_14, max(s) FILTER (WHERE w = 14) AS asof_std_14,
  max(m) FILTER (WHERE w = 30) AS asof_mean_30, max(s) FILTER (WHERE w = 30) AS asof_std_30
FROM st GROUP BY 1, 2"""

ERROR_RANGES_SQL = STAND_IN_CTE + """
SELECT * FROM err"""

COHORT_BLEND_SQL = STAND_IN_CTE + """
SELECT * FROM cohort_ranges"""

LOW_FORECAST_FALLBACK_SQL = STAND_IN_CTE + """
SELECT * FROM fallback"""

FORECAST_SUMMARY_SQL = STAND_IN_CTE + """
SELECT f.request_id, f.segment, CAST(trunc(f.point) AS BIGINT) AS forecast, CAST(trunc(f.lower) AS BIGINT) AS minimum,
       CAST(trunc(f.upper) AS BIGINT) AS maximum,
       CASE f.tier WHEN 'high' THEN 'High' WHEN 'medium' THEN 'Medium' WHEN 'low' THEN 'Low' ELSE 'Very_Low' END AS confidence,
       a.r2, NOT rc.is_recent AS stale_history
FROM fallback f JOIN recency rc USING (request_id) JOIN segs s ON s.segment = f.segment
LEFT JOIN test_acc a ON a.venue_id = rc.venue_id AND a.target = s.target"""

WEATHER_DEMAND_CTE = ENTRANCE_CTE + """,
wx AS (
  SELECT station_id, CAST(try_strptime(yyyymmdd, '%Y%m%d') AS DATE) AS obs_date,
         max(TRY_CAST(trim(tg) AS INTEGER)) AS tg, max(TRY_CAST(trim(rh) AS INTEGER)) AS rh
  FROM station_weather WHERE regexp_full_match(yyyymmdd, '[0-9]{8}') AND try_strptime(yyyymmdd, '%Y%m%d') IS NOT NULL
  GROUP BY 1, 2
),
wspine AS (
  SELECT station_id, CAST(unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY)) AS DATE) AS obs_date
  FROM wx GROUP BY 1
),
weather AS (
  SELECT s.station_id, s.obs_date, coalesce(w.tg / 10.0, 0.0) AS mean_temp_c, coalesce(w.rh / 10.0, 0.0) AS precipitation_mm
  FROM wspine s LEFT JOIN wx w USING (station_id, obs_date)
),
wd AS (
  SELECT e.venue_id, e.visit_date, e.total_visitors, w.mean_temp_c, w.precipitation_mm, dayname(e.visit_date) AS weekday_name
  FROM entrance e JOIN venues v USING (venue_id)
  JOIN weather w ON w.station_id = v.weather_station_id AND w.obs_date = e.visit_date
)"""

WEATHER_DEMAND_JOIN_SQL = WEATHER_DEMAND_CTE + """
SELECT * FROM wd"""

WEATHER_DEMAND_CORRELATION_SQL = WEATHER_DEMAND_CTE + """
SELECT venue_id,
  CASE WHEN count(*) >= 2 AND stddev_samp(total_visitors) > 0 AND stddev_samp(mean_temp_c) > 0
       THEN covar_samp(total_visitors, mean_temp_c) / (stddev_samp(total_visitors) * stddev_samp(mean_temp_c)) END AS corr_total_temp,
  CASE WHEN count(*) >= 2 AND stddev_samp(total_visitors) > 0 AND stddev_samp(precipitation_mm) > 0
       THEN covar_samp(total_visitors, precipitation_mm) / (stddev_samp(total_visitors) * stddev_samp(precipitation_mm)) END AS corr_total_precip,
  CASE WHEN count(*) >= 2 AND stddev_samp(mean_temp_c) > 0 AND stddev_samp(precipitation_mm) > 0
       THEN covar_samp(mean_temp_c, precipitation_mm) / (stddev_samp(mean_temp_c) * stddev_samp(precipitation_mm)) END AS corr_temp_precip
FROM wd GROUP BY 1"""

WEATHER_TREND_LINES_SQL = WEATHER_DEMAND_CTE + """,
l AS (
  SELECT venue_id, 'mean_temp_c' AS predictor, mean_temp_c AS x, CAST(total_visitors AS DOUBLE) AS y FROM wd
  UNION ALL SELECT venue_id, 'precipitation_mm', precipitation_mm, CAST(total_visitors AS DOUBLE) FROM wd
)
SELECT venue_id, predictor,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS slope,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) END AS intercept,
  count(*) AS n_rows
FROM l GROUP BY 1, 2"""

VALIDATE_SCENARIO_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM scenario_requests),
f AS (
  SELECT request_id, venue_id, target_date,
    coalesce(mean_temp_c, 15.0) AS mean_temp_c, coalesce(precipitation_mm, 0.0) AS precipitation_mm,
    coalesce(sunshine_hours, 6.0) AS sunshine_hours, coalesce(events_count, 2) AS events_count,
    coalesce(equipment_faults, [0, 0, 0, 0, 0, 0]::BIGINT[]) AS equipment_faults,
    CAST(coalesce(is_open, CASE WHEN isodow(target_date) = 1 THEN 0 ELSE 1 END) AS INTEGER) AS is_open,
    CAST(coalesce(public_holiday, 0) AS INTEGER) AS public_holiday,
    CAST(coalesce(public_holiday, 0) AS INTEGER) AS holiday_nl,
    CAST(coalesce(school_holiday, 0) AS INTEGER) AS school_holiday,
    coalesce(disruption_minutes, 0.0) AS disruption_minutes, coalesce(disruption_count, 0) AS disruption_count
  FROM r
),
e AS (
  SELECT *, list_filter([
      CASE WHEN NOT (mean_temp_c BETWEEN -10 AND 40) THEN 'mean_temp_c' END,
      CASE WHEN NOT (precipitation_mm BETWEEN 0 AND 100) THEN 'precipitation_mm' END,
      CASE WHEN NOT (sunshine_hours BETWEEN 0 AND 16) THEN 'sunshine_hours' END,
      CASE WHEN NOT (events_count >= 0) THEN 'events_count' END,
      CASE WHEN NOT (len(equipment_faults) = 6
                     AND len(list_filter(equipment_faults, lambda x: x IS NULL OR x < 0 OR x > 10)) = 0)
           THEN 'equipment_faults' END,
      CASE WHEN NOT (disruption_minutes >= 0) THEN 'disruption_minutes' END,
      CASE WHEN NOT (disruption_count >= 0) THEN 'disruption_count' END], lambda x: x IS NOT NULL) AS errors
  FROM f
)
SELECT *, len(errors) = 0 AS is_valid FROM e"""

WRITE_BACK_FORECASTS_SQL = STAND_IN_CTE + """,
cand AS (
  SELECT r.request_id, r.venue_id, r.target_date AS visit_date, r.submitted_at
  FROM reqs r WHERE r.target_date <= DATE '2025-05-01'
    AND NOT EXISTS (SELECT 1 FROM entrance e WHERE e.venue_id = r.venue_id AND e.visit_date = r.target_date)
  QUALIFY row_number() OVER (PARTITION BY r.venue_id, r.target_date ORDER BY r.submitted_at DESC, r.request_id DESC) = 1
),
fc AS (
  SELECT c.*, max(CASE WHEN l.segment = 'Recreatief NL' THEN l.asof_lag_7 END) AS rec_nl,
         max(CASE WHEN l.segment = 'Recreatief Buitenland' THEN l.asof_lag_7 END) AS rec_foreign,
         max(CASE WHEN l.segment = 'PO' THEN l.asof_lag_7 END) AS po, max(CASE WHEN l.segment = 'VO' THEN l.asof_lag_7 END) AS vo,
         max(CASE WHEN l.segment = 'Student' THEN l.asof_lag_7 END) AS student,
         max(CASE WHEN l.segment = 'Extern' THEN l.asof_lag_7 END) AS extern
  FROM cand c JOIN lags l USING (request_id) GROUP BY ALL
)
SELECT venue_id, visit_date, CAST(rec_nl AS DOUBLE) AS rec_nl, CAST(rec_foreign AS DOUBLE) AS rec_foreign,
       CAST(po AS DOUBLE) AS po, CAST(vo AS DOUBLE) AS vo, CAST(student AS DOUBLE) AS student, CAST(extern AS DOUBLE) AS extern,
       CAST(total_visitors AS DOUBLE) AS total_visitors, false AS has_predictions, CAST(NULL AS TIMESTAMP) AS prediction_made_date
FROM entrance
UNION ALL
SELECT venue_id, visit_date, rec_nl, rec_foreign, po, vo, student, extern,
       CAST(coalesce(rec_nl, 0) + coalesce(rec_foreign, 0) + coalesce(po, 0) + coalesce(vo, 0) + coalesce(student, 0)
            + coalesce(extern, 0) AS DOUBLE), true, CAST(submitted_at AS TIMESTAMP)
FROM fc"""

SNAPSHOT_HISTORY_VERSIONS_SQL = ENTRANCE_CTE + """
SELECT CAST(v AS BIGINT) AS version, v = 8 AS is_current, (SELECT count(*) FROM entrance) AS row_count
FROM range(3, 9) t(v)"""
