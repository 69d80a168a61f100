"""DuckDB statements that state the feed jobs' results over the raw tables."""

INCIDENTS_CTE = """
WITH inc AS (
  SELECT incident_id, source_file, station_codes, cause_en, cause_group,
         CASE WHEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
              THEN CAST(substr(start_time, 1, 10) AS DATE) END AS start_date,
         coalesce(TRY_CAST(regexp_replace(duration_minutes, '[^0-9.\\-]', '', 'g') AS DOUBLE), 0.0) AS duration_minutes
  FROM rail_incidents WHERE extra_fields IS NULL
)"""

INGEST_RAIL_INCIDENTS_SQL = INCIDENTS_CTE + """
SELECT * FROM inc"""

VENUE_DISRUPTIONS_DAILY_SQL = INCIDENTS_CTE + """,
one AS (
  SELECT * FROM inc QUALIFY row_number() OVER (PARTITION BY incident_id
    ORDER BY source_file DESC NULLS LAST, duration_minutes DESC, start_date DESC NULLS LAST, station_codes DESC NULLS LAST) = 1
)
SELECT v.venue_id, o.start_date AS disruption_date, sum(o.duration_minutes) AS disruption_minutes,
       count(*) AS disruption_count
FROM one o JOIN venues v ON v.station_code IS NOT NULL AND contains(o.station_codes, v.station_code)
WHERE o.start_date IS NOT NULL AND o.station_codes IS NOT NULL
GROUP BY 1, 2"""

STATION_DAYS_CTE = """
WITH wtyped AS (
  SELECT station_id,
         CASE WHEN regexp_full_match(yyyymmdd, '[0-9]{8}') THEN CAST(try_strptime(yyyymmdd, '%Y%m%d') AS DATE) END AS obs_date,
         TRY_CAST(trim(tg) AS INTEGER) AS tg, TRY_CAST(trim(tx) AS INTEGER) AS tx, TRY_CAST(trim(tn) AS INTEGER) AS tn,
         TRY_CAST(trim(rh) AS INTEGER) AS rh, TRY_CAST(trim(sq) AS INTEGER) AS sq
  FROM station_weather
),
wdays AS (
  SELECT station_id, obs_date, max(tg) AS tg, max(tx) AS tx, max(tn) AS tn, max(rh) AS rh, max(sq) AS sq
  FROM wtyped WHERE obs_date IS NOT NULL GROUP BY 1, 2
),
wspine AS (
  SELECT station_id, CAST(unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY)) AS DATE) AS obs_date
  FROM wdays GROUP BY station_id
),
weather AS (
  SELECT s.station_id, s.obs_date,
         coalesce(d.tg / 10.0, 0.0) AS mean_temp_c, coalesce(d.tx / 10.0, 0.0) AS max_temp_c,
         coalesce(d.tn / 10.0, 0.0) AS min_temp_c, coalesce(d.rh / 10.0, 0.0) AS precipitation_mm,
         coalesce(d.sq / 10.0, 0.0) AS sunshine_hours
  FROM wspine s LEFT JOIN wdays d USING (station_id, obs_date)
)"""

INGEST_STATION_WEATHER_SQL = STATION_DAYS_CTE + """
SELECT * FROM weather"""

FILL_FORWARD_BACKWARD_SQL = STATION_DAYS_CTE + """
SELECT station_id, obs_date,
       coalesce(tg / 10.0,
                last_value(tg / 10.0 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY obs_date
                                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(tg / 10.0 IGNORE NULLS) OVER (PARTITION BY station_id ORDER BY obs_date
                                                          ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
                0.0) AS mean_temp_c
FROM wdays"""

INTERPOLATE_WEATHER_GAPS_SQL = STATION_DAYS_CTE + """,
x AS (
  SELECT s.station_id, s.obs_date, d.tg / 10.0 AS v FROM wspine s LEFT JOIN wdays d USING (station_id, obs_date)
),
y AS (
  SELECT *,
    last_value(CASE WHEN v IS NOT NULL THEN obs_date END IGNORE NULLS) OVER w1 AS pd,
    last_value(v IGNORE NULLS) OVER w1 AS pv,
    first_value(CASE WHEN v IS NOT NULL THEN obs_date END IGNORE NULLS) OVER w2 AS nd,
    first_value(v IGNORE NULLS) OVER w2 AS nv
  FROM x
  WINDOW w1 AS (PARTITION BY station_id ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w2 AS (PARTITION BY station_id ORDER BY obs_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT station_id, obs_date,
       coalesce(v, CASE WHEN pd IS NOT NULL AND nd IS NOT NULL
                        THEN pv + (nv - pv) * (obs_date - pd) / (nd - pd) END) AS mean_temp_c
FROM y"""

WEATHER_FLAGS_BINS_SQL = STATION_DAYS_CTE + """
SELECT station_id, obs_date,
       CASE WHEN mean_temp_c > 15 AND precipitation_mm < 1 THEN 1 ELSE 0 END AS good_weather,
       CASE WHEN mean_temp_c < 10 OR precipitation_mm > 5 THEN 1 ELSE 0 END AS bad_weather,
       CASE WHEN mean_temp_c > 5 AND mean_temp_c <= 15 THEN 1 ELSE 0 END AS temp_mild,
       CASE WHEN mean_temp_c > 15 AND mean_temp_c <= 25 THEN 1 ELSE 0 END AS temp_warm,
       CASE WHEN mean_temp_c > 25 THEN 1 ELSE 0 END AS temp_hot,
       CASE WHEN precipitation_mm > 0.1 AND precipitation_mm <= 5 THEN 1 ELSE 0 END AS rain_light,
       CASE WHEN precipitation_mm > 5 THEN 1 ELSE 0 END AS rain_heavy
FROM weather"""

# Holiday calendars over the default range 2022-01-01 .. 2025-04-30.
HOLIDAY_CTE = """
WITH dates AS (
  SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2025-04-30', INTERVAL 1 DAY)) AS DATE) AS cal_date
),
pub AS (
  SELECT DISTINCT country, CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) AS cal_date
  FROM holiday_periods WHERE kind = 'Public' AND try_strptime(start_date, '%Y-%m-%d') IS NOT NULL
),
public_flags AS (
  SELECT c.country, d.cal_date, CASE WHEN p.country IS NOT NULL THEN 1 ELSE 0 END AS is_public_holiday
  FROM (SELECT DISTINCT country FROM holiday_periods) c CROSS JOIN dates d
  LEFT JOIN pub p ON p.country = c.country AND p.cal_date = d.cal_date
),
periods AS (
  SELECT holiday_id, CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) AS ps,
         CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) AS pe, subdivisions
  FROM holiday_periods WHERE country = 'NL' AND kind = 'School'
),
regions AS (SELECT unnest(['north', 'central', 'south']) AS region_code),
school_flags AS (
  SELECT r.region_code, d.cal_date,
         CASE WHEN EXISTS (
           SELECT 1 FROM periods p
           WHERE p.ps IS NOT NULL AND p.pe IS NOT NULL AND p.ps <= p.pe AND d.cal_date BETWEEN p.ps AND p.pe
             AND (p.subdivisions IS NULL OR len(p.subdivisions) = 0
                  OR list_contains(list_transform(p.subdivisions, lambda s: s.code), r.region_code))
         ) THEN 1 ELSE 0 END AS school_holiday
  FROM regions r CROSS JOIN dates d
),
foreign_flags AS (
  SELECT d.cal_date,
    CASE WHEN EXISTS (SELECT 1 FROM pub p WHERE p.country = 'DE' AND p.cal_date = d.cal_date) THEN 1 ELSE 0 END AS holiday_de,
    CASE WHEN EXISTS (SELECT 1 FROM pub p WHERE p.country = 'BE' AND p.cal_date = d.cal_date) THEN 1 ELSE 0 END AS holiday_be,
    CASE WHEN EXISTS (SELECT 1 FROM pub p WHERE p.country = 'FR' AND p.cal_date = d.cal_date) THEN 1 ELSE 0 END AS holiday_fr,
    CASE WHEN EXISTS (SELECT 1 FROM pub p WHERE p.country = 'IT' AND p.cal_date = d.cal_date) THEN 1 ELSE 0 END AS holiday_it,
    CASE WHEN EXISTS (SELECT 1 FROM pub p WHERE p.country = 'GB' AND p.cal_date = d.cal_date) THEN 1 ELSE 0 END AS holiday_gb
  FROM dates d
),
venue_flags AS (
  SELECT v.venue_id, d.cal_date, coalesce(s.school_holiday, 0) AS school_holiday,
         coalesce(pf.is_public_holiday, 0) AS public_holiday,
         f.holiday_de, f.holiday_be, f.holiday_fr, f.holiday_it, f.holiday_gb,
         greatest(f.holiday_de, f.holiday_be, f.holiday_fr, f.holiday_it, f.holiday_gb) AS holiday_all
  FROM venues v CROSS JOIN dates d
  LEFT JOIN school_flags s ON s.region_code = v.region_code AND s.cal_date = d.cal_date
  LEFT JOIN public_flags pf ON pf.country = 'NL' AND pf.cal_date = d.cal_date
  JOIN foreign_flags f ON f.cal_date = d.cal_date
)"""

PUBLIC_HOLIDAY_FLAGS_SQL = HOLIDAY_CTE + """
SELECT country, cal_date, is_public_holiday FROM public_flags"""

SCHOOL_HOLIDAY_FLAGS_SQL = HOLIDAY_CTE + """
SELECT region_code, cal_date, school_holiday, dayname(cal_date) AS day_name, CAST(year(cal_date) AS INTEGER) AS year,
       CAST(month(cal_date) AS INTEGER) AS month, CASE WHEN isodow(cal_date) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM school_flags"""

FOREIGN_HOLIDAY_FLAGS_SQL = HOLIDAY_CTE + """
SELECT cal_date, holiday_de, holiday_be, holiday_fr, holiday_it, holiday_gb,
       greatest(holiday_de, holiday_be, holiday_fr, holiday_it, holiday_gb) AS holiday_all
FROM foreign_flags"""

INGEST_HOLIDAY_CALENDAR_SQL = """
SELECT DISTINCT holiday_id, country, kind AS holiday_type, coalesce(names[1].text, '') AS holiday_name,
       CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) AS start_date, CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) AS end_date,
       coalesce(nationwide, false) AS nationwide, coalesce(subdivisions[1].code, '') AS subdivision_code,
       coalesce(subdivisions[1].short_name, '') AS subdivision_name
FROM holiday_periods"""

HOLIDAY_REGION_LIST_SQL = """
WITH s AS (
  SELECT holiday_id, unnest(subdivisions) AS s FROM holiday_periods WHERE country = 'NL' AND kind = 'School'
)
SELECT s.code AS code, min(s.short_name) AS short_name, count(DISTINCT holiday_id) AS periods FROM s GROUP BY 1"""

HOLIDAY_DENSITY_SQL = HOLIDAY_CTE + """,
h AS (SELECT venue_id, cal_date, greatest(school_holiday, public_holiday) AS is_holiday FROM venue_flags)
SELECT venue_id, cal_date, is_holiday,
       CASE WHEN count(*) OVER w7 = 7 THEN avg(is_holiday) OVER w7 END AS holiday_density_7,
       CASE WHEN count(*) OVER w14 = 14 THEN avg(is_holiday) OVER w14 END AS holiday_density_14,
       CASE WHEN count(*) OVER w30 = 30 THEN avg(is_holiday) OVER w30 END AS holiday_density_30
FROM h
WINDOW w7 AS (PARTITION BY venue_id ORDER BY cal_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w14 AS (PARTITION BY venue_id ORDER BY cal_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY venue_id ORDER BY cal_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"""

HOLIDAY_EFFECT_FEATURES_SQL = HOLIDAY_CTE + """,
t AS (
  SELECT *, school_holiday + public_holiday + holiday_de + holiday_be + holiday_fr + holiday_it + holiday_gb
            + holiday_all AS total
  FROM venue_flags
)
SELECT venue_id, cal_date, CAST(total AS INTEGER) AS total_holidays, CAST(public_holiday AS INTEGER) AS domestic_holiday_effect,
       CAST(total - public_holiday AS INTEGER) AS foreign_holiday_effect,
       CAST(2 * school_holiday + total AS INTEGER) AS education_holiday_effect
FROM t"""

STAFFING_INTERACTIONS_SQL = HOLIDAY_CTE + """,
t AS (
  SELECT venue_id, cal_date,
         greatest(school_holiday, public_holiday, holiday_de, holiday_be, holiday_fr, holiday_it, holiday_gb,
                  holiday_all) AS any_holiday,
         CASE WHEN isodow(cal_date) >= 6 THEN 1 ELSE 0 END AS is_weekend
  FROM venue_flags
)
SELECT venue_id, cal_date, CAST(any_holiday AS INTEGER) AS any_holiday, is_weekend,
       CAST(is_weekend * any_holiday AS INTEGER) AS weekend_holiday
FROM t"""

# Monthly indicators: the long table, the month grid and the wide indicator table.
INDICATORS_CTE = """
WITH lines AS (
  SELECT *, replace(lower(file_stem), ' ', '_') AS indicator,
         TRY_CAST(regexp_replace(first_cell, '[^0-9]', '', 'g') AS INTEGER) AS year,
         min(row_no) OVER (PARTITION BY file_stem, province) AS hdr
  FROM monthly_figures
),
kept AS (SELECT * FROM lines WHERE row_no <> hdr AND year BETWEEN 2020 AND 2025),
cells AS (
  SELECT indicator, province, year, row_no, m.month, m.cell
  FROM kept, (SELECT 1 AS month, jan AS cell UNION ALL SELECT 2, feb UNION ALL SELECT 3, mrt UNION ALL SELECT 4, apr
              UNION ALL SELECT 5, mei UNION ALL SELECT 6, jun UNION ALL SELECT 7, jul UNION ALL SELECT 8, aug
              UNION ALL SELECT 9, sep UNION ALL SELECT 10, okt UNION ALL SELECT 11, nov UNION ALL SELECT 12, dec) m0,
       LATERAL (SELECT m0.month, CASE m0.month WHEN 1 THEN kept.jan WHEN 2 THEN kept.feb WHEN 3 THEN kept.mrt
                  WHEN 4 THEN kept.apr WHEN 5 THEN kept.mei WHEN 6 THEN kept.jun WHEN 7 THEN kept.jul
                  WHEN 8 THEN kept.aug WHEN 9 THEN kept.sep WHEN 10 THEN kept.okt WHEN 11 THEN kept.nov
                  ELSE kept.dec END AS cell) m
),
long AS (
  SELECT indicator, province, year, month,
         CASE WHEN cell IS NULL OR regexp_replace(cell, '[, ]', '', 'g') = '' THEN NULL
              ELSE coalesce(TRY_CAST(regexp_replace(cell, '[, ]', '', 'g') AS DOUBLE), 0.0) END AS value
  FROM cells
  QUALIFY row_number() OVER (PARTITION BY indicator, province, year, month ORDER BY row_no DESC) = 1
),
grid AS (
  SELECT DISTINCT province, year, unnest(range(1, 13)) AS month FROM long
),
wide AS (
  SELECT g.province, g.year, g.month,
    max(CASE WHEN l.indicator = 'hotel_guests' THEN l.value END) AS H,
    max(CASE WHEN l.indicator = 'business_travel' THEN l.value END) AS C,
    max(CASE WHEN l.indicator = 'theater_visits' THEN l.value END) AS T,
    max(CASE WHEN l.indicator = 'museum_visits' THEN l.value END) AS M,
    max(CASE WHEN l.indicator = 'venue_visits' THEN l.value END) AS V
  FROM grid g LEFT JOIN long l USING (province, year, month)
  GROUP BY 1, 2, 3
)"""

INGEST_MONTHLY_INDICATORS_SQL = INDICATORS_CTE + """
SELECT indicator, province, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, value FROM long"""

HOTEL_SEASON_INDICES_SQL = INDICATORS_CTE + """,
y AS (SELECT province, year, avg(H) AS Y FROM wide GROUP BY 1, 2),
s AS (
  SELECT a.province, a.year, a.month, a.H,
         (SELECT count(*) FROM wide b WHERE b.province = a.province AND b.month = a.month AND b.H < a.H) AS below,
         (SELECT count(*) FROM wide b WHERE b.province = a.province AND b.month = a.month AND b.H IS NOT NULL) AS n
  FROM wide a
),
r AS (
  SELECT s.*, y.Y,
         CASE WHEN s.H IS NULL OR y.Y IS NULL OR y.Y <= 0 THEN 1.0 ELSE s.H / y.Y END AS idx
  FROM s JOIN y USING (province, year)
)
SELECT province, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, idx AS hotel_occupancy_index,
       CASE WHEN H IS NULL THEN 50.0 ELSE 100.0 * below / n END AS tourism_season_strength,
       CASE WHEN H IS NULL THEN NULL WHEN Y <= 0 THEN 1.0 ELSE H / Y END AS seasonal_multiplier,
       greatest(0.5, least(1.5, idx)) AS tourism_pressure_coefficient
FROM r"""

BUSINESS_CULTURAL_RATIOS_SQL = INDICATORS_CTE + """,
r AS (
  SELECT province, year, month, H, C, T, M, V, coalesce(T, 0) + coalesce(M, 0) AS E,
         CASE WHEN M IS NULL OR V IS NULL THEN NULL WHEN V <= 0 THEN 0.0 ELSE (M - V) / V END AS comp
  FROM wide
)
SELECT province, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
  CASE WHEN C IS NULL OR H IS NULL THEN NULL WHEN H <= 0 THEN 0.0 ELSE C / H END AS international_visitor_ratio,
  CASE WHEN C IS NULL OR H IS NULL THEN NULL WHEN H - C <= 0 THEN 0.0 ELSE C / (H - C) END AS business_leisure_balance,
  E AS cultural_engagement_score,
  CASE WHEN H IS NULL THEN NULL WHEN H <= 0 THEN 0.0 ELSE E / H END AS cultural_vs_tourism_ratio,
  CASE WHEN V IS NULL OR M IS NULL THEN NULL WHEN M <= 0 THEN 0.0 ELSE V / M END AS venue_market_share,
  comp AS competitor_activity_index,
  CASE WHEN comp IS NULL OR 1 + 0.1 * comp = 0 THEN NULL ELSE 1.0 / (1 + 0.1 * comp) END AS cultural_saturation_factor
FROM r"""

MONTH_TOURISM_RANK_SQL = INDICATORS_CTE + """,
g AS (SELECT DISTINCT province, unnest(range(1, 13)) AS month FROM long),
m AS (SELECT province, month, avg(value) AS mean_hotel_guests FROM long WHERE indicator = 'hotel_guests' GROUP BY 1, 2),
r AS (
  SELECT g.province, g.month, m.mean_hotel_guests,
         row_number() OVER (PARTITION BY g.province ORDER BY m.mean_hotel_guests DESC NULLS LAST, g.month) AS rk
  FROM g LEFT JOIN m USING (province, month)
)
SELECT province, CAST(month AS INTEGER) AS month, mean_hotel_guests, CAST(rk AS INTEGER) AS month_tourism_rank,
       CASE WHEN rk <= 4 THEN 1 ELSE 0 END AS peak_season_flag,
       CASE WHEN rk BETWEEN 5 AND 8 THEN 1 ELSE 0 END AS shoulder_season_flag
FROM r"""

INDICATOR_GROWTH_MOMENTUM_SQL = INDICATORS_CTE + """
SELECT a.indicator, a.province, CAST(a.year AS INTEGER) AS year, CAST(a.month AS INTEGER) AS month,
  CASE WHEN a.value IS NULL OR y.value IS NULL THEN NULL WHEN y.value <= 0 THEN 0.0
       ELSE 100.0 * (a.value - y.value) / y.value END AS yoy_growth,
  CASE WHEN a.value IS NULL OR m.value IS NULL THEN NULL WHEN m.value <= 0 THEN 0.0
       ELSE 100.0 * (a.value - m.value) / m.value END AS momentum
FROM long a
LEFT JOIN long y ON y.indicator = a.indicator AND y.province = a.province AND y.month = a.month AND y.year = a.year - 1
LEFT JOIN long m ON m.indicator = a.indicator AND m.province = a.province AND m.year = a.year AND m.month = a.month - 2"""

MONTHLY_EXPECTED_BASELINE_SQL = INDICATORS_CTE + """,
d AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2025-04-30', INTERVAL 1 DAY)) AS DATE) AS cal_date),
p AS (SELECT DISTINCT province FROM long)
SELECT p.province, d.cal_date,
       l.value / day(last_day(d.cal_date)) * ([0.9, 0.95, 1.0, 1.05, 1.1, 1.25, 1.15])[isodow(d.cal_date)]
         AS monthly_expected_baseline
FROM p CROSS JOIN d
LEFT JOIN long l ON l.province = p.province AND l.indicator = 'venue_visits' AND l.year = year(d.cal_date)
                 AND l.month = month(d.cal_date)"""

FLATTEN_WEATHER_FORECASTS_SQL = """
WITH f AS (SELECT DISTINCT ON (fetch_id) fetch_id, station_id, fetched_at, try(CAST(body AS JSON)) AS j FROM weather_forecasts),
d AS (
  SELECT fetch_id, station_id, fetched_at, unnest(CAST(j->'$.forecast.forecastday' AS JSON[])) AS e
  FROM f WHERE json_type(j->'$.forecast.forecastday') = 'ARRAY'
)
SELECT fetch_id, station_id, fetched_at, CAST(try_strptime(e->>'$.date', '%Y-%m-%d') AS DATE) AS forecast_date,
       TRY_CAST(e->'$.day.avgtemp_c' AS DOUBLE) AS avgtemp_c, TRY_CAST(e->'$.day.totalprecip_mm' AS DOUBLE) AS totalprecip_mm
FROM d"""
