-- How many invoiced rows have all four milestone dates.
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
complete AS (SELECT count(*) AS n FROM lead_times WHERE measure = 'v1')
SELECT (SELECT count(*) FROM invoiced_deals) AS total, n AS complete,
       (SELECT count(*) FROM invoiced_deals) - n AS dropped
FROM complete
