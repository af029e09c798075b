-- uses: reportable
WITH calendar AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(reportingdate)), last_day(max(reportingdate)), INTERVAL 1 DAY
    ))::date AS day
    FROM margin_accounts
), expected AS (
    SELECT day, date_trunc('month', day)::date AS month_start,
           unnest(['CME', 'ICC', 'ICEU', 'ICUS', 'LCHLTD', 'LCHSA', 'EUX']) AS house
    FROM calendar WHERE isodow(day) <= 5
), checked AS (
    SELECT *, EXISTS (FROM reportable r WHERE r.house = e.house AND business_date = day) AS reported
    FROM expected e
)
SELECT month_start, house, max(day) AS month_end, count(*)::int AS weekdays,
       count(*) FILTER (reported)::int AS reported_days,
       min(day) FILTER (NOT reported) AS first_missing_day,
       arg_max(reported, day) AS month_end_reported
FROM checked GROUP BY ALL
