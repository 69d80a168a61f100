"""DuckDB statements that state the ticket jobs' results over the raw tables."""

# Clean scans: valid time in opening hours, a known segment, each scan_id once.
CLEAN_SCANS_CTE = """
clean AS (
  SELECT DISTINCT scan_id, venue_id,
         CAST(substr(scan_time, 1, 10) AS DATE) AS visit_date,
         CAST(substr(scan_time, 12, 2) AS INTEGER) AS hour,
         CASE lower(trim(visitor_group))
           WHEN 'recreatief nl' THEN 'rec_nl' WHEN 'recreatief buitenland' THEN 'rec_foreign'
           WHEN 'po' THEN 'po' WHEN 'vo' THEN 'vo' WHEN 'student' THEN 'student' WHEN 'extern' THEN 'extern'
         END AS segment,
         coalesce(visitors, 0) AS visitors
  FROM ticket_scans
  WHERE try_strptime(scan_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND CAST(substr(scan_time, 12, 2) AS INTEGER) BETWEEN 10 AND 17
)"""

# The gap-free daily entrance table.
ENTRANCE_CTE = "WITH" + CLEAN_SCANS_CTE + """,
counts AS (
  SELECT venue_id, visit_date,
         sum(CASE WHEN segment = 'rec_nl' THEN visitors ELSE 0 END) AS rec_nl,
         sum(CASE WHEN segment = 'rec_foreign' THEN visitors ELSE 0 END) AS rec_foreign,
         sum(CASE WHEN segment = 'po' THEN visitors ELSE 0 END) AS po,
         sum(CASE WHEN segment = 'vo' THEN visitors ELSE 0 END) AS vo,
         sum(CASE WHEN segment = 'student' THEN visitors ELSE 0 END) AS student,
         sum(CASE WHEN segment = 'extern' THEN visitors ELSE 0 END) AS extern
  FROM clean WHERE segment IS NOT NULL GROUP BY venue_id, visit_date
),
spine AS (
  SELECT venue_id, CAST(unnest(generate_series(min(visit_date), max(visit_date), INTERVAL 1 DAY)) AS DATE) AS visit_date
  FROM counts GROUP BY venue_id
),
entrance AS (
  SELECT s.venue_id, s.visit_date,
         CAST(coalesce(c.rec_nl, 0) AS BIGINT) AS rec_nl, CAST(coalesce(c.rec_foreign, 0) AS BIGINT) AS rec_foreign,
         CAST(coalesce(c.po, 0) AS BIGINT) AS po, CAST(coalesce(c.vo, 0) AS BIGINT) AS vo,
         CAST(coalesce(c.student, 0) AS BIGINT) AS student, CAST(coalesce(c.extern, 0) AS BIGINT) AS extern,
         CAST(coalesce(c.rec_nl, 0) + coalesce(c.rec_foreign, 0) + coalesce(c.po, 0) + coalesce(c.vo, 0)
              + coalesce(c.student, 0) + coalesce(c.extern, 0) AS BIGINT) AS total_visitors
  FROM spine s LEFT JOIN counts c USING (venue_id, visit_date)
),
entrance_long AS (
  SELECT venue_id, visit_date, 'Recreatief NL' AS segment, rec_nl AS visitors FROM entrance
  UNION ALL SELECT venue_id, visit_date, 'Recreatief Buitenland', rec_foreign FROM entrance
  UNION ALL SELECT venue_id, visit_date, 'PO', po FROM entrance
  UNION ALL SELECT venue_id, visit_date, 'VO', vo FROM entrance
  UNION ALL SELECT venue_id, visit_date, 'Student', student FROM entrance
  UNION ALL SELECT venue_id, visit_date, 'Extern', extern FROM entrance
  UNION ALL SELECT venue_id, visit_date, 'Total', total_visitors FROM entrance
)"""

INGEST_TICKET_SCANS_SQL = ENTRANCE_CTE + """
SELECT * FROM entrance"""

DAILY_DEMAND_VS_LAST_WEEK_SQL = ENTRANCE_CTE + """
SELECT venue_id, visit_date, segment, visitors,
       lag(visitors, 7) OVER w AS last_week,
       visitors - lag(visitors, 7) OVER w AS change_vs_last_week,
       CASE WHEN count(*) OVER w7 = 7 THEN avg(visitors) OVER w7 END AS trailing_7_mean
FROM entrance_long
WINDOW w AS (PARTITION BY venue_id, segment ORDER BY visit_date),
       w7 AS (PARTITION BY venue_id, segment ORDER BY visit_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"""

DEMAND_LAG_FEATURES_SQL = ENTRANCE_CTE + """
SELECT venue_id, visit_date, segment,
       lag(visitors, 1) OVER w AS lag_1, lag(visitors, 7) OVER w AS lag_7,
       lag(visitors, 14) OVER w AS lag_14, lag(visitors, 28) OVER w AS lag_28,
       lag(visitors, 7) OVER w AS lastweek_sameday,
       (lag(visitors, 7) OVER w + lag(visitors, 14) OVER w + lag(visitors, 21) OVER w + lag(visitors, 28) OVER w) / 4.0
         AS avg_4weeks_sameday
FROM entrance_long
WINDOW w AS (PARTITION BY venue_id, segment ORDER BY visit_date)"""

DEMAND_ROLLING_FEATURES_SQL = ENTRANCE_CTE + """
SELECT venue_id, visit_date, segment,
       CASE WHEN count(*) OVER w7 = 7 THEN avg(visitors) OVER w7 END AS rolling_mean_7,
       CASE WHEN count(*) OVER w7 = 7 THEN stddev_samp(visitors) OVER w7 END AS rolling_std_7,
       CASE WHEN count(*) OVER w14 = 14 THEN avg(visitors) OVER w14 END AS rolling_mean_14,
       CASE WHEN count(*) OVER w14 = 14 THEN stddev_samp(visitors) OVER w14 END AS rolling_std_14,
       CASE WHEN count(*) OVER w30 = 30 THEN avg(visitors) OVER w30 END AS rolling_mean_30,
       CASE WHEN count(*) OVER w30 = 30 THEN stddev_samp(visitors) OVER w30 END AS rolling_std_30
FROM entrance_long
WINDOW w7 AS (PARTITION BY venue_id, segment ORDER BY visit_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w14 AS (PARTITION BY venue_id, segment ORDER BY visit_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
       w30 AS (PARTITION BY venue_id, segment ORDER BY visit_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)"""

SEGMENT_GROUP_HISTORY_SQL = ENTRANCE_CTE + """,
groups AS (
  SELECT venue_id, visit_date, 'recreational' AS group_name, rec_nl + rec_foreign AS group_visitors FROM entrance
  UNION ALL SELECT venue_id, visit_date, 'educational', po + vo + student FROM entrance
)
SELECT venue_id, visit_date, group_name, group_visitors,
       lag(group_visitors, 1) OVER w AS lag_1, lag(group_visitors, 7) OVER w AS lag_7,
       lag(group_visitors, 14) OVER w AS lag_14, lag(group_visitors, 28) OVER w AS lag_28,
       CASE WHEN count(*) OVER w7 = 7 THEN avg(group_visitors) OVER w7 END AS rolling_mean_7,
       CASE WHEN count(*) OVER w14 = 14 THEN avg(group_visitors) OVER w14 END AS rolling_mean_14,
       CASE WHEN count(*) OVER w30 = 30 THEN avg(group_visitors) OVER w30 END AS rolling_mean_30
FROM groups
WINDOW w AS (PARTITION BY venue_id, group_name ORDER BY visit_date),
       w7 AS (PARTITION BY venue_id, group_name ORDER BY visit_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w14 AS (PARTITION BY venue_id, group_name ORDER BY visit_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
       w30 AS (PARTITION BY venue_id, group_name ORDER BY visit_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)"""

ROLLING_MEDIAN_MIN_MAX_SQL = ENTRANCE_CTE + """
SELECT venue_id, visit_date,
       CASE WHEN count(*) OVER w7 = 7 THEN quantile_cont(total_visitors, 0.5) OVER w7 END AS rolling_median_7,
       CASE WHEN count(*) OVER w7 = 7 THEN CAST(min(total_visitors) OVER w7 AS DOUBLE) END AS rolling_min_7,
       CASE WHEN count(*) OVER w7 = 7 THEN CAST(max(total_visitors) OVER w7 AS DOUBLE) END AS rolling_max_7,
       CASE WHEN count(*) OVER w14 = 14 THEN quantile_cont(total_visitors, 0.5) OVER w14 END AS rolling_median_14,
       CASE WHEN count(*) OVER w14 = 14 THEN CAST(min(total_visitors) OVER w14 AS DOUBLE) END AS rolling_min_14,
       CASE WHEN count(*) OVER w14 = 14 THEN CAST(max(total_visitors) OVER w14 AS DOUBLE) END AS rolling_max_14,
       CASE WHEN count(*) OVER w30 = 30 THEN quantile_cont(total_visitors, 0.5) OVER w30 END AS rolling_median_30,
       CASE WHEN count(*) OVER w30 = 30 THEN CAST(min(total_visitors) OVER w30 AS DOUBLE) END AS rolling_min_30,
       CASE WHEN count(*) OVER w30 = 30 THEN CAST(max(total_visitors) OVER w30 AS DOUBLE) END AS rolling_max_30
FROM entrance
WINDOW w7 AS (PARTITION BY venue_id ORDER BY visit_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w14 AS (PARTITION BY venue_id ORDER BY visit_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
       w30 AS (PARTITION BY venue_id ORDER BY visit_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)"""

IQR_OUTLIER_FLAGS_SQL = ENTRANCE_CTE + """,
q AS (
  SELECT venue_id, quantile_cont(total_visitors, 0.25) AS q1, quantile_cont(total_visitors, 0.75) AS q3
  FROM entrance GROUP BY venue_id
)
SELECT e.venue_id, e.visit_date, e.total_visitors, q.q1, q.q3,
       (e.total_visitors < q.q1 - 1.5 * (q.q3 - q.q1) OR e.total_visitors > q.q3 + 1.5 * (q.q3 - q.q1)) AS is_outlier
FROM entrance e JOIN q USING (venue_id)"""

HOURLY_VISITOR_PROFILE_SQL = "WITH" + CLEAN_SCANS_CTE + """,
per_day AS (
  SELECT venue_id, visit_date,
         sum(CASE WHEN hour = 10 THEN visitors ELSE 0 END) AS h10, sum(CASE WHEN hour = 11 THEN visitors ELSE 0 END) AS h11,
         sum(CASE WHEN hour = 12 THEN visitors ELSE 0 END) AS h12, sum(CASE WHEN hour = 13 THEN visitors ELSE 0 END) AS h13,
         sum(CASE WHEN hour = 14 THEN visitors ELSE 0 END) AS h14, sum(CASE WHEN hour = 15 THEN visitors ELSE 0 END) AS h15,
         sum(CASE WHEN hour = 16 THEN visitors ELSE 0 END) AS h16, sum(CASE WHEN hour = 17 THEN visitors ELSE 0 END) AS h17,
         sum(visitors) AS total
  FROM clean GROUP BY venue_id, visit_date
)
SELECT venue_id, CAST(year(visit_date) AS INTEGER) AS year, CAST(isodow(visit_date) - 1 AS INTEGER) AS weekday,
       round_even(avg(h10), 1) AS h10, round_even(avg(h11), 1) AS h11, round_even(avg(h12), 1) AS h12,
       round_even(avg(h13), 1) AS h13, round_even(avg(h14), 1) AS h14, round_even(avg(h15), 1) AS h15,
       round_even(avg(h16), 1) AS h16, round_even(avg(h17), 1) AS h17, round_even(avg(total), 1) AS total
FROM per_day GROUP BY 1, 2, 3"""

TICKET_QUALITY_REPORT_SQL = """
WITH s AS (
  SELECT *, try_strptime(scan_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL AS valid,
         count(DISTINCT source_file) OVER (PARTITION BY scan_id) > 1 AS reexp
  FROM ticket_scans
)
SELECT venue_id, source_file, count(*) AS rows,
       count(*) - count(DISTINCT scan_id) AS repeated_rows,
       count(*) FILTER (WHERE reexp) AS reexported_rows,
       count(*) FILTER (WHERE NOT valid) AS bad_time,
       count(*) FILTER (WHERE valid AND (TRY_CAST(substr(scan_time, 12, 2) AS INTEGER) < 10
                                          OR TRY_CAST(substr(scan_time, 12, 2) AS INTEGER) > 17)) AS out_of_hours,
       count(*) FILTER (WHERE lower(trim(visitor_group)) NOT IN ('recreatief nl', 'recreatief buitenland', 'po', 'vo', 'student', 'extern')
                           OR visitor_group IS NULL) AS unknown_group,
       count(*) FILTER (WHERE visitors IS NULL) AS null_visitors,
       count(*) FILTER (WHERE visitors = 0) AS zero_visitors,
       count(*) FILTER (WHERE visitors < 0) AS negative_visitors
FROM s GROUP BY venue_id, source_file"""

HOURLY_COUNTS_SQL = "WITH" + CLEAN_SCANS_CTE + """
SELECT venue_id, visit_date,
       sum(CASE WHEN hour = 10 THEN visitors ELSE 0 END) AS h10, sum(CASE WHEN hour = 11 THEN visitors ELSE 0 END) AS h11,
       sum(CASE WHEN hour = 12 THEN visitors ELSE 0 END) AS h12, sum(CASE WHEN hour = 13 THEN visitors ELSE 0 END) AS h13,
       sum(CASE WHEN hour = 14 THEN visitors ELSE 0 END) AS h14, sum(CASE WHEN hour = 15 THEN visitors ELSE 0 END) AS h15,
       sum(CASE WHEN hour = 16 THEN visitors ELSE 0 END) AS h16, sum(CASE WHEN hour = 17 THEN visitors ELSE 0 END) AS h17,
       sum(visitors) AS total
FROM clean GROUP BY venue_id, visit_date"""

EXPORT_HEADER_COLLISIONS_SQL = """
WITH h AS (
  SELECT source_file, visitor_group AS header, replace(replace(lower(visitor_group), ' ', '_'), '/', '_') AS standard_name,
         count(*) AS scans
  FROM ticket_scans WHERE visitor_group IS NOT NULL GROUP BY 1, 2
)
SELECT *, EXISTS (SELECT 1 FROM h o WHERE o.source_file = h.source_file AND o.standard_name = h.standard_name
                  AND o.header <> h.header) AS collides
FROM h"""
