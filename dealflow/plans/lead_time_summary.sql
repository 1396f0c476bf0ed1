-- Summary statistics and quantile band counts per non-negative lead time.
-- lead_times is the complete-case lead-time query, inlined.
WITH lead_times AS (
    WITH parsed AS (
        SELECT deal_id, verzekeraar,
            CASE WHEN regexp_full_match(intake_datum, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(intake_datum AS TIMESTAMP)
                 WHEN regexp_full_match(intake_datum, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(intake_datum, '%d-%m-%Y') END AS intake,
            CASE WHEN regexp_full_match(mag_gedeclareerd_worden_datum, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(mag_gedeclareerd_worden_datum AS TIMESTAMP)
                 WHEN regexp_full_match(mag_gedeclareerd_worden_datum, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(mag_gedeclareerd_worden_datum, '%d-%m-%Y') END AS approval,
            CASE WHEN regexp_full_match(factuurdatum, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(factuurdatum AS TIMESTAMP)
                 WHEN regexp_full_match(factuurdatum, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(factuurdatum, '%d-%m-%Y') END AS invoice,
            CASE WHEN regexp_full_match(hoeveelheid_begeleiding_set_op, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(hoeveelheid_begeleiding_set_op AS TIMESTAMP)
                 WHEN regexp_full_match(hoeveelheid_begeleiding_set_op, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(hoeveelheid_begeleiding_set_op, '%d-%m-%Y') END AS guidance
        FROM invoiced_deals
    ),
    complete AS (
        SELECT * FROM parsed
        WHERE intake IS NOT NULL AND approval IS NOT NULL AND invoice IS NOT NULL AND guidance IS NOT NULL
    )
    SELECT deal_id, verzekeraar, 'v1' AS measure, CAST(floor(date_diff('second', intake, approval) / 86400.0) AS BIGINT) AS days FROM complete
    UNION ALL
    SELECT deal_id, verzekeraar, 'v2', CAST(floor(date_diff('second', approval, invoice) / 86400.0) AS BIGINT) FROM complete
    UNION ALL
    SELECT deal_id, verzekeraar, 'v3', CAST(floor(date_diff('second', intake, guidance) / 86400.0) AS BIGINT) FROM complete
),
measures AS (SELECT unnest(['v1', 'v2', 'v3']) AS measure),
valid AS (SELECT * FROM lead_times WHERE days >= 0),
q AS (
    SELECT measure, count(*) AS n, avg(days) AS mean,
        quantile_cont(days, 0.5) AS median, quantile_cont(days, 0.1) AS p10,
        quantile_cont(days, 0.25) AS p25, quantile_cont(days, 0.75) AS p75,
        quantile_cont(days, 0.9) AS p90
    FROM valid GROUP BY measure
),
bands AS (
    SELECT v.measure,
        count(*) FILTER (WHERE v.days BETWEEN q.p25 AND q.p75) AS in_iqr,
        count(*) FILTER (WHERE v.days BETWEEN q.p10 AND q.p90) AS in_p10_p90
    FROM valid v JOIN q USING (measure) GROUP BY v.measure
)
SELECT m.measure, coalesce(q.n, 0) AS n,
    round_even(q.mean * 10, 0) / 10 AS mean, round_even(q.median * 10, 0) / 10 AS median,
    round_even(q.p10 * 10, 0) / 10 AS p10, round_even(q.p25 * 10, 0) / 10 AS p25,
    round_even(q.p75 * 10, 0) / 10 AS p75, round_even(q.p90 * 10, 0) / 10 AS p90,
    coalesce(b.in_iqr, 0) AS in_iqr, coalesce(b.in_p10_p90, 0) AS in_p10_p90
FROM measures m LEFT JOIN q USING (measure) LEFT JOIN bands b USING (measure)
