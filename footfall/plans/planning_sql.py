"""DuckDB statements that state the planning jobs' results over the raw tables."""

# Cleaned plan rows: parsed date (dd-MMM-yy, yy = 20yy), typed counts, flags.
PLAN_CTE = """
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(sheet_date, '[0-9]{2}-[A-Za-z]{3}-[0-9]{2}') THEN
      CAST(try_strptime('20' || substr(sheet_date, 8, 2) || '-' ||
        CASE lower(substr(sheet_date, 4, 3)) WHEN 'jan' THEN '01' WHEN 'feb' THEN '02' WHEN 'mar' THEN '03'
          WHEN 'apr' THEN '04' WHEN 'may' THEN '05' WHEN 'jun' THEN '06' WHEN 'jul' THEN '07' WHEN 'aug' THEN '08'
          WHEN 'sep' THEN '09' WHEN 'oct' THEN '10' WHEN 'nov' THEN '11' WHEN 'dec' THEN '12' END
        || '-' || substr(sheet_date, 1, 2), '%Y-%m-%d') AS DATE) END AS plan_date
  FROM plan_days
),
plan AS (
  SELECT venue_id, source_file, plan_date, weekday_name, status,
    CASE WHEN lower(trim(status)) = 'open' THEN 1 ELSE 0 END AS is_open,
    CASE WHEN lower(weekday_name) IN ('saturday', 'sunday', 'zaterdag', 'zondag') THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN school_vacation IS NOT NULL THEN 1 ELSE 0 END AS school_holiday,
    CASE WHEN holiday_name IS NOT NULL THEN 1 ELSE 0 END AS public_holiday,
    CASE WHEN event_name IS NOT NULL THEN 1 ELSE 0 END AS has_event,
    TRY_CAST(trim(act_rec_nl) AS DOUBLE) AS act_rec_nl, TRY_CAST(trim(act_rec_foreign) AS DOUBLE) AS act_rec_foreign,
    TRY_CAST(trim(act_schools) AS DOUBLE) AS act_schools, TRY_CAST(trim(act_student) AS DOUBLE) AS act_student,
    TRY_CAST(trim(act_extern) AS DOUBLE) AS act_extern, TRY_CAST(trim(act_po) AS DOUBLE) AS act_po,
    TRY_CAST(trim(act_vo) AS DOUBLE) AS act_vo, TRY_CAST(trim(act_total) AS DOUBLE) AS act_total,
    TRY_CAST(trim(fc_rec_nl) AS DOUBLE) AS fc_rec_nl, TRY_CAST(trim(fc_rec_foreign) AS DOUBLE) AS fc_rec_foreign,
    TRY_CAST(trim(fc_schools) AS DOUBLE) AS fc_schools, TRY_CAST(trim(fc_student) AS DOUBLE) AS fc_student,
    TRY_CAST(trim(fc_extern) AS DOUBLE) AS fc_extern, TRY_CAST(trim(booked_po) AS DOUBLE) AS booked_po,
    TRY_CAST(trim(booked_vo) AS DOUBLE) AS booked_vo, TRY_CAST(trim(fc_total) AS DOUBLE) AS fc_total,
    trim(staffing_level) AS staffing_level
  FROM parsed WHERE plan_date IS NOT NULL
),
first_plan AS (
  SELECT * FROM plan
  QUALIFY row_number() OVER (PARTITION BY venue_id, plan_date
                             ORDER BY source_file ASC NULLS LAST, act_total ASC NULLS LAST, fc_total ASC NULLS LAST,
                                      staffing_level ASC NULLS LAST, status ASC NULLS LAST) = 1
),
coded AS (
  SELECT *, CASE staffing_level WHEN 'Gesloten' THEN 0 WHEN 'Gesloten maandag' THEN 1 WHEN 'A min' THEN 2
              WHEN 'A' THEN 3 WHEN 'B' THEN 4 WHEN 'C' THEN 5 WHEN 'D' THEN 6 ELSE -1 END AS level_code
  FROM first_plan
),
trainable AS (
  SELECT * FROM coded WHERE is_open = 1 AND level_code BETWEEN 2 AND 6
),
split AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY venue_id ORDER BY plan_date)
                      <= floor(count(*) OVER (PARTITION BY venue_id) * 0.8) THEN 'train' ELSE 'test' END AS split
  FROM trainable
),
stand_in AS (
  SELECT venue_id, plan_date, split, staffing_level AS actual, level_code AS actual_code,
         lag(level_code, 7) OVER (PARTITION BY venue_id ORDER BY plan_date) AS pred_code
  FROM split
),
predicted AS (
  SELECT *, CASE pred_code WHEN 0 THEN 'Gesloten' WHEN 1 THEN 'Gesloten maandag' WHEN 2 THEN 'A min'
              WHEN 3 THEN 'A' WHEN 4 THEN 'B' WHEN 5 THEN 'C' WHEN 6 THEN 'D' END AS predicted
  FROM stand_in WHERE pred_code IS NOT NULL
)"""

INGEST_PLAN_SHEETS_SQL = PLAN_CTE + """
SELECT p.venue_id, p.source_file, p.plan_date, p.is_open, p.is_weekend, p.school_holiday, p.public_holiday, p.has_event,
       p.act_total, p.fc_total,
       CASE WHEN p.fc_total <> 0 THEN p.act_total / p.fc_total END AS plan_accuracy,
       p.act_total - p.fc_total AS plan_error,
       CASE WHEN p.fc_total <> 0 THEN 100.0 * (p.act_total - p.fc_total) / p.fc_total END AS plan_error_pct,
       p.staffing_level, CAST(dayofyear(p.plan_date) AS INTEGER) AS day_of_year,
       CASE WHEN day(p.plan_date) = 1 THEN 1 ELSE 0 END AS is_month_start,
       CASE WHEN p.plan_date = last_day(p.plan_date) THEN 1 ELSE 0 END AS is_month_end,
       p.public_holiday * p.has_event AS holiday_event,
       p.school_holiday * p.is_weekend AS school_holiday_weekend
FROM plan p"""

BOOKING_CONVERSION_SQL = PLAN_CTE + """
SELECT venue_id, plan_date,
       CASE WHEN booked_po <> 0 THEN act_po / booked_po END AS po_conversion,
       CASE WHEN booked_vo <> 0 THEN act_vo / booked_vo END AS vo_conversion
FROM first_plan"""

FORECAST_MIX_RATIOS_SQL = PLAN_CTE + """
SELECT venue_id, plan_date,
       coalesce(CASE WHEN fc_total <> 0 THEN fc_rec_nl / fc_total END, 0.0) AS mix_rec_nl,
       coalesce(CASE WHEN fc_total <> 0 THEN fc_rec_foreign / fc_total END, 0.0) AS mix_rec_foreign,
       coalesce(CASE WHEN fc_total <> 0 THEN fc_schools / fc_total END, 0.0) AS mix_schools,
       coalesce(CASE WHEN fc_total <> 0 THEN fc_student / fc_total END, 0.0) AS mix_student,
       coalesce(CASE WHEN fc_total <> 0 THEN fc_extern / fc_total END, 0.0) AS mix_extern
FROM first_plan"""

FORECAST_TREND_FEATURES_SQL = PLAN_CTE + """
SELECT a.venue_id, a.plan_date, a.fc_total - b.fc_total AS fc_trend_3, a.fc_total - c.fc_total AS fc_trend_7
FROM first_plan a
LEFT JOIN first_plan b ON b.venue_id = a.venue_id AND b.plan_date = a.plan_date - INTERVAL 3 DAY
LEFT JOIN first_plan c ON c.venue_id = a.venue_id AND c.plan_date = a.plan_date - INTERVAL 7 DAY"""

DEMAND_BY_STAFFING_LEVEL_SQL = PLAN_CTE + """
SELECT venue_id, staffing_level, count(*) AS days,
       round_even(avg(act_total), 2) AS mean_total, round_even(median(act_total), 2) AS median_total,
       round_even(stddev_samp(act_total), 2) AS std_total, round_even(min(act_total), 2) AS min_total,
       round_even(max(act_total), 2) AS max_total
FROM first_plan WHERE staffing_level IS NOT NULL GROUP BY venue_id, staffing_level"""

STAFFING_LEVEL_DISTRIBUTION_SQL = PLAN_CTE + """
SELECT venue_id, coalesce(staffing_level, 'Unknown') AS staffing_level, count(*) AS days
FROM first_plan GROUP BY 1, 2"""

STAFFING_WEEKDAY_SHARES_SQL = PLAN_CTE + """,
g AS (
  SELECT venue_id, CAST(isodow(plan_date) - 1 AS INTEGER) AS weekday, staffing_level, count(*) AS n
  FROM first_plan WHERE staffing_level IS NOT NULL GROUP BY 1, 2, 3
)
SELECT venue_id, weekday, staffing_level,
       round_even(100.0 * n / sum(n) OVER (PARTITION BY venue_id, weekday), 1) AS share_pct
FROM g"""

FILL_NUMERIC_MEDIAN_SQL = PLAN_CTE + """
SELECT venue_id, source_file, plan_date,
       coalesce(act_total, median(act_total) OVER (PARTITION BY venue_id), 0.0) AS act_total,
       coalesce(fc_total, median(fc_total) OVER (PARTITION BY venue_id), 0.0) AS fc_total
FROM plan"""

FILL_TEXT_MODE_SQL = PLAN_CTE + """,
t AS (SELECT venue_id, source_file, plan_date, trim(status) AS status, staffing_level FROM plan),
ms AS (
  SELECT venue_id, status AS v FROM t WHERE status IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY count(*) DESC, v COLLATE "binary") = 1
),
ml AS (
  SELECT venue_id, staffing_level AS v FROM t WHERE staffing_level IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY count(*) DESC, v COLLATE "binary") = 1
)
SELECT t.venue_id, t.source_file, t.plan_date, coalesce(t.status, ms.v, '0') AS status,
       coalesce(t.staffing_level, ml.v, '0') AS staffing_level
FROM t LEFT JOIN ms USING (venue_id) LEFT JOIN ml USING (venue_id)"""

LOAD_LATEST_HISTORY_SQL = PLAN_CTE + """
SELECT venue_id, plan_date, source_file, act_total, fc_total, staffing_level FROM plan
QUALIFY row_number() OVER (PARTITION BY venue_id, plan_date
                           ORDER BY source_file DESC NULLS LAST, act_total ASC NULLS LAST, fc_total ASC NULLS LAST,
                                    staffing_level ASC NULLS LAST, status ASC NULLS LAST) = 1"""

PLAN_SEGMENT_SHARES_SQL = PLAN_CTE + """
SELECT venue_id, source_file, plan_date,
       coalesce(CASE WHEN act_total <> 0 THEN 100.0 * act_rec_nl / act_total END, 0.0) AS share_rec_nl,
       coalesce(CASE WHEN act_total <> 0 THEN 100.0 * act_rec_foreign / act_total END, 0.0) AS share_rec_foreign,
       coalesce(CASE WHEN act_total <> 0 THEN 100.0 * act_schools / act_total END, 0.0) AS share_schools,
       coalesce(CASE WHEN act_total <> 0 THEN 100.0 * act_student / act_total END, 0.0) AS share_student,
       coalesce(CASE WHEN act_total <> 0 THEN 100.0 * act_extern / act_total END, 0.0) AS share_extern
FROM plan"""

STAFFING_LEVEL_CODES_SQL = PLAN_CTE + """
SELECT venue_id, source_file, plan_date, staffing_level,
       CASE staffing_level WHEN 'Gesloten' THEN 0 WHEN 'Gesloten maandag' THEN 1 WHEN 'A min' THEN 2
         WHEN 'A' THEN 3 WHEN 'B' THEN 4 WHEN 'C' THEN 5 WHEN 'D' THEN 6 ELSE -1 END AS level_code,
       CASE staffing_level WHEN 'Gesloten' THEN 0 WHEN 'Gesloten maandag' THEN 1 WHEN 'A min' THEN 2
         WHEN 'A' THEN 3 WHEN 'B' THEN 4 WHEN 'C' THEN 5 WHEN 'D' THEN 6 ELSE 3 END AS feature_code
FROM plan"""

TRAINABLE_STAFFING_DAYS_SQL = PLAN_CTE + """
SELECT venue_id, plan_date, staffing_level, level_code FROM trainable"""

SPLIT_TRAIN_TEST_SQL = PLAN_CTE + """
SELECT venue_id, plan_date, split FROM split"""

STRATIFIED_STAFFING_SPLIT_SQL = PLAN_CTE + """
SELECT venue_id, plan_date, level_code,
       CASE WHEN row_number() OVER (PARTITION BY level_code ORDER BY md5(concat_ws('|', '42', venue_id, CAST(plan_date AS DATE))))
                 <= floor(count(*) OVER (PARTITION BY level_code) * 0.2 + 0.5) THEN 'test' ELSE 'train' END AS split
FROM trainable"""

STAFFING_LAGS_SQL = PLAN_CTE + """
SELECT venue_id, plan_date,
       lag(level_code, 1) OVER w AS crew_lag_1, lag(level_code, 7) OVER w AS crew_lag_7,
       lag(level_code, 14) OVER w AS crew_lag_14, lag(level_code, 7) OVER w AS crew_size_last_week
FROM trainable WINDOW w AS (PARTITION BY venue_id ORDER BY plan_date)"""

STAFFING_ROLLING_MODE_STABILITY_SQL = PLAN_CTE + """,
numbered AS (SELECT venue_id, plan_date, level_code,
                    row_number() OVER (PARTITION BY venue_id ORDER BY plan_date) AS rn FROM trainable),
frames AS (
  SELECT a.venue_id, a.plan_date, w.width, b.level_code
  FROM numbered a CROSS JOIN (VALUES (7), (14)) w(width)
  JOIN numbered b ON b.venue_id = a.venue_id AND b.rn BETWEEN a.rn - w.width AND a.rn - 1
  WHERE a.rn > w.width
),
counts AS (
  SELECT venue_id, plan_date, width, level_code, count(*) AS n FROM frames GROUP BY ALL
),
modes AS (
  SELECT venue_id, plan_date, width, level_code AS mode_code, n,
         avg(level_code * n) OVER (PARTITION BY venue_id, plan_date, width) AS dummy
  FROM counts
  QUALIFY row_number() OVER (PARTITION BY venue_id, plan_date, width ORDER BY n DESC, level_code) = 1
),
means AS (SELECT venue_id, plan_date, width, avg(level_code) AS m FROM frames GROUP BY ALL),
res AS (
  SELECT m.venue_id, m.plan_date, m.width, CAST(m.mode_code AS INTEGER) AS mode_code,
         CASE WHEN me.m <= 0 THEN 0.6 ELSE m.n / m.width END AS stability
  FROM modes m JOIN means me USING (venue_id, plan_date, width)
)
SELECT t.venue_id, t.plan_date, r7.mode_code AS crew_mode_7, r7.stability AS crew_stability_7,
       r14.mode_code AS crew_mode_14, r14.stability AS crew_stability_14
FROM trainable t
LEFT JOIN res r7 ON r7.venue_id = t.venue_id AND r7.plan_date = t.plan_date AND r7.width = 7
LEFT JOIN res r14 ON r14.venue_id = t.venue_id AND r14.plan_date = t.plan_date AND r14.width = 14"""

WEEKDAY_EXPANDING_STAFFING_MEAN_SQL = PLAN_CTE + """
SELECT venue_id, plan_date,
       avg(level_code) OVER (PARTITION BY venue_id, isodow(plan_date) ORDER BY plan_date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS weekday_crew_avg
FROM trainable"""

CONFUSION_MATRIX_SQL = PLAN_CTE + """
SELECT venue_id, split, actual AS actual_level, predicted AS predicted_level, count(*) AS days
FROM predicted GROUP BY ALL"""

STAFFING_OFF_BY_ONE_SQL = PLAN_CTE + """
SELECT venue_id, split, count(*) AS n_rows,
       avg(CASE WHEN actual_code = pred_code THEN 1.0 ELSE 0.0 END) AS exact_share,
       avg(CASE WHEN abs(actual_code - pred_code) = 1 THEN 1.0 ELSE 0.0 END) AS off_by_one_share,
       avg(CASE WHEN abs(actual_code - pred_code) > 1 THEN 1.0 ELSE 0.0 END) AS worse_share
FROM predicted GROUP BY ALL"""

CLASSIFICATION_METRICS_SQL = PLAN_CTE + """,
labels AS (SELECT venue_id, split, actual AS label FROM predicted UNION SELECT venue_id, split, predicted FROM predicted),
per AS (
  SELECT l.venue_id, l.split, l.label,
         count(*) FILTER (WHERE p.actual = l.label AND p.predicted = l.label) AS tp,
         count(*) FILTER (WHERE p.actual = l.label) AS support,
         count(*) FILTER (WHERE p.predicted = l.label) AS npred
  FROM labels l JOIN predicted p USING (venue_id, split) GROUP BY ALL
),
per2 AS (
  SELECT venue_id, split, label,
         CASE WHEN npred > 0 THEN tp / npred ELSE 0.0 END AS precision,
         CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall, support
  FROM per
),
per3 AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
  FROM per2
)
SELECT venue_id, split, label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM per3
UNION ALL
SELECT venue_id, split, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM per3 GROUP BY ALL
UNION ALL
SELECT venue_id, split, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM per3 GROUP BY ALL
UNION ALL
SELECT venue_id, split, 'accuracy', NULL, NULL, avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END),
       CAST(count(*) AS BIGINT) FROM predicted GROUP BY ALL"""

NULL_ZERO_PROFILE_SQL = """
WITH cols AS (
  SELECT unnest(['venue_id', 'source_file', 'sheet_date', 'weekday_name', 'status', 'opening_time', 'closing_time',
                 'school_vacation', 'vacation_region', 'holiday_name', 'event_name', 'act_rec_nl', 'act_rec_foreign',
                 'act_schools', 'act_student', 'act_extern', 'act_po', 'act_vo', 'act_total', 'staffing_level',
                 'fc_rec_nl', 'fc_rec_foreign', 'fc_schools', 'fc_student', 'fc_extern', 'booked_po', 'booked_vo',
                 'fc_total', 'fc_staffing_level', 'fc_comment']) AS column_name
),
cells AS (
  SELECT c.column_name,
         CASE WHEN c.column_name = 'venue_id' THEN CAST(p.venue_id AS VARCHAR)
              ELSE json_extract_string(to_json(p), '$.' || c.column_name) END AS v,
         CASE WHEN c.column_name = 'venue_id' THEN p.venue_id = 0 END AS num_zero
  FROM plan_days p CROSS JOIN cols c
)
SELECT column_name, count(*) FILTER (WHERE v IS NULL) AS null_count,
       count(*) FILTER (WHERE CASE WHEN column_name = 'venue_id' THEN num_zero ELSE v IN ('', '0') END) AS zero_count,
       round_even(100.0 * count(*) FILTER (WHERE v IS NULL) / count(*), 2) AS null_pct
FROM cells GROUP BY column_name"""

PLAN_ACCURACY_BY_MONTH_SQL = PLAN_CTE + """
SELECT venue_id, CAST(date_trunc('month', plan_date) AS DATE) AS month, count(*) AS days,
       avg(abs(act_total - fc_total)) AS mean_abs_error, avg(act_total - fc_total) AS mean_error,
       avg(CASE WHEN fc_total > 0 THEN abs(act_total - fc_total) / fc_total * 100.0 END) AS mean_abs_pct_error
FROM first_plan WHERE act_total IS NOT NULL AND fc_total IS NOT NULL GROUP BY 1, 2"""
