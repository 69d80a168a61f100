"""DuckDB statements that state the modelling-table and staffing-feature jobs' results."""

from footfall.plans.feeds_sql import HOLIDAY_CTE, INCIDENTS_CTE, STATION_DAYS_CTE
from footfall.plans.planning_sql import PLAN_CTE
from footfall.plans.sqlparts import combine
from footfall.plans.tickets_sql import ENTRANCE_CTE

PROVINCES = ["Westmark", "Oostveld", "Zeeroord", "Heidegaard", "Rivierland", "Duinhoven", "Veenstede", "Kroonmark"]

REGION_HOTEL_PIVOT_SQL = """
WITH cells AS (
  SELECT obs_date, province, count(DISTINCT hotel_guests_k) AS nd, max(hotel_guests_k) AS v FROM region_daily GROUP BY 1, 2
),
d AS (SELECT DISTINCT obs_date FROM region_daily)
SELECT d.obs_date, """ + ", ".join(
    f"max(CASE WHEN c.province = '{p}' AND c.nd <= 1 THEN c.v END) AS hotel_{p.lower()}" for p in PROVINCES) + """
FROM d LEFT JOIN cells c USING (obs_date) GROUP BY d.obs_date"""

MERGED_CTE = combine(ENTRANCE_CTE, PLAN_CTE, STATION_DAYS_CTE, INCIDENTS_CTE, """
WITH one AS (
  SELECT * FROM inc QUALIFY row_number() OVER (PARTITION BY incident_id
    ORDER BY source_file DESC NULLS LAST, duration_minutes DESC, start_date DESC NULLS LAST, station_codes DESC NULLS LAST) = 1
),
dis AS (
  SELECT v.venue_id, o.start_date AS cal_date, sum(o.duration_minutes) AS disruption_minutes, count(*) AS disruption_count
  FROM one o JOIN venues v ON v.station_code IS NOT NULL AND contains(o.station_codes, v.station_code)
  WHERE o.start_date IS NOT NULL AND o.station_codes IS NOT NULL GROUP BY 1, 2
),
rd AS (
  SELECT * FROM region_daily
  QUALIFY row_number() OVER (PARTITION BY obs_date, province ORDER BY hotel_guests_k ASC NULLS LAST, event_count ASC NULLS LAST) = 1
),
vspine AS (
  SELECT v.venue_id, v.province, v.region_code, v.weather_station_id, d.cal_date
  FROM venues v CROSS JOIN (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2025-04-30', INTERVAL 1 DAY)) AS DATE) AS cal_date) d
),
merged AS (
  SELECT s.venue_id, s.cal_date, e.total_visitors, w.mean_temp_c, w.precipitation_mm, w.sunshine_hours,
         di.disruption_minutes, di.disruption_count, r.hotel_guests_k, r.event_count, fp.staffing_level, fp.is_open AS given_open
  FROM vspine s
  LEFT JOIN entrance e ON e.venue_id = s.venue_id AND e.visit_date = s.cal_date
  LEFT JOIN weather w ON w.station_id = s.weather_station_id AND w.obs_date = s.cal_date
  LEFT JOIN dis di ON di.venue_id = s.venue_id AND di.cal_date = s.cal_date
  LEFT JOIN rd r ON r.province = s.province AND r.obs_date = s.cal_date
  LEFT JOIN first_plan fp ON fp.venue_id = s.venue_id AND fp.plan_date = s.cal_date
)""")

MERGE_SOURCES_ON_SPINE_SQL = MERGED_CTE + """
SELECT venue_id, cal_date, total_visitors, mean_temp_c, precipitation_mm, sunshine_hours, disruption_minutes,
       disruption_count, hotel_guests_k, event_count, staffing_level
FROM merged"""

IMPUTE_OPEN_DAYS_SQL = MERGED_CTE + """,
x AS (
  SELECT venue_id, cal_date,
         CASE WHEN total_visitors > 0 THEN 1 WHEN total_visitors <= 0 THEN 0 ELSE given_open END AS k
  FROM merged
),
habit AS (
  SELECT venue_id, isodow(cal_date) AS wd, k FROM x WHERE k IS NOT NULL GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY venue_id, wd ORDER BY count(*) DESC, k) = 1
)
SELECT x.venue_id, x.cal_date, CAST(coalesce(x.k, h.k, 1) AS INTEGER) AS is_open
FROM x LEFT JOIN habit h ON h.venue_id = x.venue_id AND h.wd = isodow(x.cal_date)"""

# Trainable days with weather, good-weather and any-holiday flags.
STAFFING_DAYS_CTE = combine(PLAN_CTE, STATION_DAYS_CTE, HOLIDAY_CTE, """
WITH sd AS (
  SELECT t.venue_id, t.plan_date, t.level_code, t.split,
         CASE WHEN w.mean_temp_c > 15 AND w.precipitation_mm < 1 THEN 1 ELSE 0 END AS good_weather,
         w.mean_temp_c, w.precipitation_mm, w.sunshine_hours,
         coalesce(greatest(vf.school_holiday, vf.public_holiday, vf.holiday_de, vf.holiday_be, vf.holiday_fr,
                           vf.holiday_it, vf.holiday_gb, vf.holiday_all), 0) AS any_holiday
  FROM split t LEFT JOIN venues v USING (venue_id)
  LEFT JOIN weather w ON w.station_id = v.weather_station_id AND w.obs_date = t.plan_date
  LEFT JOIN venue_flags vf ON vf.venue_id = t.venue_id AND vf.cal_date = t.plan_date
),
reqs AS (SELECT DISTINCT ON (request_id) * FROM scenario_requests)""")

STAFFING_ROLLING_FLAG_SHARE_SQL = STAFFING_DAYS_CTE + """
SELECT venue_id, plan_date,
       CASE WHEN count(*) OVER w7 = 7 THEN avg(good_weather) OVER w7 END AS good_weather_share_7,
       CASE WHEN count(*) OVER w14 = 14 THEN avg(good_weather) OVER w14 END AS good_weather_share_14,
       CASE WHEN count(*) OVER w7 = 7 THEN avg(any_holiday) OVER w7 END AS holiday_share_7,
       CASE WHEN count(*) OVER w14 = 14 THEN avg(any_holiday) OVER w14 END AS holiday_share_14
FROM sd
WINDOW w7 AS (PARTITION BY venue_id ORDER BY plan_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w14 AS (PARTITION BY venue_id ORDER BY plan_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)"""

STANDARDIZE_FEATURES_SQL = STAFFING_DAYS_CTE + """,
st AS (
  SELECT venue_id,
    avg(mean_temp_c) FILTER (WHERE split = 'train') AS mt, stddev_pop(mean_temp_c) FILTER (WHERE split = 'train') AS st,
    avg(precipitation_mm) FILTER (WHERE split = 'train') AS mp, stddev_pop(precipitation_mm) FILTER (WHERE split = 'train') AS sp,
    avg(sunshine_hours) FILTER (WHERE split = 'train') AS ms, stddev_pop(sunshine_hours) FILTER (WHERE split = 'train') AS ss
  FROM sd GROUP BY 1
)
SELECT sd.venue_id, sd.plan_date, sd.split,
       (sd.mean_temp_c - st.mt) / CASE WHEN st.st = 0 THEN 1 ELSE st.st END AS z_temp,
       (sd.precipitation_mm - st.mp) / CASE WHEN st.sp = 0 THEN 1 ELSE st.sp END AS z_precip,
       (sd.sunshine_hours - st.ms) / CASE WHEN st.ss = 0 THEN 1 ELSE st.ss END AS z_sun
FROM sd JOIN st USING (venue_id)"""

ANOVA_FEATURE_SCORES_SQL = STAFFING_DAYS_CTE + """,
tr AS (
  SELECT venue_id, level_code, f.feature, f.x
  FROM sd, LATERAL (VALUES ('mean_temp_c', mean_temp_c), ('precipitation_mm', precipitation_mm),
                           ('sunshine_hours', sunshine_hours), ('weekday', CAST(isodow(plan_date) - 1 AS DOUBLE)),
                           ('any_holiday', CAST(any_holiday AS DOUBLE))) f(feature, x)
  WHERE split = 'train' AND f.x IS NOT NULL
),
g AS (SELECT venue_id, feature, level_code, count(*) AS n, avg(x) AS m, var_pop(x) * count(*) AS ssw FROM tr GROUP BY ALL),
t AS (SELECT venue_id, feature, avg(x) AS gm, count(*) AS nt FROM tr GROUP BY ALL),
a AS (
  SELECT g.venue_id, g.feature, count(*) AS k, max(t.nt) AS nt, sum(g.n * (g.m - t.gm) * (g.m - t.gm)) AS ssb, sum(g.ssw) AS ssw
  FROM g JOIN t USING (venue_id, feature) GROUP BY ALL
),
allf AS (
  SELECT DISTINCT venue_id, f.feature FROM sd,
    (VALUES ('mean_temp_c'), ('precipitation_mm'), ('sunshine_hours'), ('weekday'), ('any_holiday')) f(feature)
  WHERE split = 'train'
),
sc AS (
  SELECT allf.venue_id, allf.feature,
         CASE WHEN k >= 2 AND nt - k > 0 AND ssw > 0 THEN (ssb / (k - 1)) / (ssw / (nt - k)) END AS f_score
  FROM allf LEFT JOIN a USING (venue_id, feature)
)
SELECT venue_id, feature, f_score,
       row_number() OVER (PARTITION BY venue_id ORDER BY f_score DESC NULLS LAST, feature) <= 5 AS selected
FROM sc"""

STAFFING_HISTORY_RECENT_SQL = STAFFING_DAYS_CTE + """,
num AS (SELECT *, row_number() OVER (PARTITION BY venue_id ORDER BY plan_date) AS rn FROM sd),
anchor AS (
  SELECT r.request_id, r.venue_id, r.target_date,
         (SELECT max(plan_date) FROM sd WHERE sd.venue_id = r.venue_id AND isodow(sd.plan_date) = isodow(r.target_date)
            AND sd.plan_date < r.target_date) AS ad,
         (SELECT avg(level_code) FROM sd WHERE sd.venue_id = r.venue_id AND isodow(sd.plan_date) = isodow(r.target_date)
            AND sd.plan_date < r.target_date) AS wa
  FROM reqs r
),
a2 AS (SELECT a.*, n.rn, n.level_code FROM anchor a LEFT JOIN num n ON n.venue_id = a.venue_id AND n.plan_date = a.ad),
frames AS (
  SELECT a2.request_id, w.w, n.level_code AS c, n.good_weather, n.any_holiday
  FROM a2 CROSS JOIN (VALUES (7), (14)) w(w)
  JOIN num n ON n.venue_id = a2.venue_id AND n.rn BETWEEN a2.rn - w.w + 1 AND a2.rn
  WHERE a2.rn >= w.w
),
md AS (
  SELECT request_id, w, c AS mode, count(*) AS n FROM frames GROUP BY request_id, w, c
  QUALIFY row_number() OVER (PARTITION BY request_id, w ORDER BY count(*) DESC, c) = 1
),
fs AS (SELECT request_id, w, avg(good_weather) AS gw, avg(any_holiday) AS hol FROM frames GROUP BY ALL)
SELECT a2.request_id,
  CAST(coalesce(a2.level_code, 3) AS INTEGER) AS crew_lag_1, CAST(coalesce(a2.level_code, 3) AS INTEGER) AS crew_lag_7,
  CAST(coalesce(a2.level_code, 3) AS INTEGER) AS crew_lag_14,
  CAST(coalesce(m7.mode, 3) AS INTEGER) AS crew_mode_7, CAST(coalesce(m14.mode, 3) AS INTEGER) AS crew_mode_14,
  coalesce(m7.n / 7.0, 0.7) AS crew_stability_7, coalesce(m14.n / 14.0, 0.6) AS crew_stability_14,
  coalesce(f7.gw, 0.3) AS good_weather_share_7, coalesce(f14.gw, 0.3) AS good_weather_share_14,
  coalesce(f7.hol, 0.1) AS holiday_share_7, coalesce(f14.hol, 0.1) AS holiday_share_14,
  coalesce(a2.wa, 3.0) AS weekday_crew_avg
FROM a2
LEFT JOIN md m7 ON m7.request_id = a2.request_id AND m7.w = 7
LEFT JOIN md m14 ON m14.request_id = a2.request_id AND m14.w = 14
LEFT JOIN fs f7 ON f7.request_id = a2.request_id AND f7.w = 7
LEFT JOIN fs f14 ON f14.request_id = a2.request_id AND f14.w = 14"""

STAFFING_HISTORY_COHORT_SQL = STAFFING_DAYS_CTE + """,
cd AS (
  SELECT r.request_id, CAST(s.level_code AS DOUBLE) AS c, s.good_weather, s.any_holiday,
         isodow(s.plan_date) = isodow(r.target_date) AS same_wd, month(s.plan_date) = month(r.target_date) AS same_m
  FROM reqs r JOIN sd s ON s.venue_id = r.venue_id AND s.plan_date < r.target_date
   AND (isodow(s.plan_date) = isodow(r.target_date) OR month(s.plan_date) = month(r.target_date))
),
kinds AS (
  SELECT request_id, 'weekday_month' AS kind, 1 AS prio, 3 AS need, c, good_weather, any_holiday FROM cd WHERE same_wd AND same_m
  UNION ALL SELECT request_id, 'weekday', 2, 10, c, good_weather, any_holiday FROM cd WHERE same_wd
  UNION ALL SELECT request_id, 'month', 3, 1, c, good_weather, any_holiday FROM cd WHERE same_m
),
agg AS (
  SELECT request_id, kind, prio, need, count(*) AS n, avg(c) AS mean, stddev_samp(c) AS std,
         avg(good_weather) AS gw, avg(any_holiday) AS hol
  FROM kinds GROUP BY ALL
),
modes AS (
  SELECT request_id, kind, c AS mode FROM kinds GROUP BY request_id, kind, c
  QUALIFY row_number() OVER (PARTITION BY request_id, kind ORDER BY count(*) DESC, c) = 1
),
best AS (
  SELECT a.*, m.mode FROM agg a JOIN modes m USING (request_id, kind) WHERE n >= need
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY prio) = 1
)
SELECT r.request_id, b.kind AS cohort_kind, coalesce(b.n, 0) AS cohort_days, coalesce(b.mean, 3.0) AS crew_lag,
       coalesce(b.mean, 3.0) AS weekday_crew_avg, CAST(coalesce(b.mode, 3) AS INTEGER) AS crew_mode,
       CASE WHEN b.kind IS NULL THEN 0.7 ELSE 1 - coalesce(b.std, 0) / b.mean END AS crew_stability,
       coalesce(b.gw, 0.3) AS good_weather_share, coalesce(b.hol, 0.1) AS holiday_share
FROM reqs r LEFT JOIN best b USING (request_id)"""
