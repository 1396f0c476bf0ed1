-- Count and share of billable complete cases per raw insurer.
WITH parsed AS (
    SELECT deal_id, verzekeraar, declarabel_status,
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
),
billable AS (
    SELECT verzekeraar FROM complete
    WHERE lower(regexp_replace(declarabel_status, '^\s+|\s+$', '', 'g')) IN ('true', '1', 'yes')
),
insurer_shares AS (
    SELECT verzekeraar, count(*) AS n, count(*) / (SELECT count(*) FROM billable) AS share
    FROM billable WHERE verzekeraar IS NOT NULL GROUP BY verzekeraar
)
SELECT * FROM insurer_shares
