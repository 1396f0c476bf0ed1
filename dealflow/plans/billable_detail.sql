-- Selected billable cases, newest first, numbered from 1 (ties on id broken by insurer, status, approval).
-- Deal creation times are CRM times: outer white space removed; blank/nan/none/nat are
-- missing; all digits are epoch milliseconds; ISO with optional zone (UTC if none); then
-- month-first mm-dd-yyyy, then day-first dd-mm-yyyy. Sheet dates are ISO
-- yyyy-mm-dd[ hh:mm:ss] or day-first dd-mm-yyyy.

WITH created AS (
    SELECT deal_id, CASE
            WHEN regexp_replace(properties['createdate'], '^\s+|\s+$', '', 'g') IS NULL OR lower(regexp_replace(properties['createdate'], '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none', 'nat') THEN NULL
            WHEN regexp_full_match(regexp_replace(properties['createdate'], '^\s+|\s+$', '', 'g'), '[0-9]+') THEN
                CASE WHEN try_cast(regexp_replace(properties['createdate'], '^\s+|\s+$', '', 'g') AS HUGEINT) <= 253402300799999 THEN make_timestamp(CAST(regexp_replace(properties['createdate'], '^\s+|\s+$', '', 'g') AS BIGINT) * 1000) END
            WHEN regexp_full_match(regexp_replace(properties['createdate'], '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?')
                THEN try_cast(regexp_replace(properties['createdate'], '^\s+|\s+$', '', 'g') AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            WHEN regexp_full_match(regexp_replace(properties['createdate'], '^\s+|\s+$', '', 'g'), '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                THEN coalesce(try_strptime(regexp_replace(properties['createdate'], '^\s+|\s+$', '', 'g'), '%m-%d-%Y'), try_strptime(regexp_replace(properties['createdate'], '^\s+|\s+$', '', 'g'), '%d-%m-%Y'))
        END AS created
    FROM deals WHERE deal_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY page_id, page_pos) = 1
),
rows AS (
    SELECT i.*, c.created,
        CASE WHEN regexp_replace(verzekeraar, '^\s+|\s+$', '', 'g') IS NULL
              OR regexp_replace(verzekeraar, '^\s+|\s+$', '', 'g') IN ('', 'nan', 'None') THEN 'Onbekend'
         WHEN regexp_replace(verzekeraar, '^\s+|\s+$', '', 'g') = 'univé' THEN 'Unive'
         WHEN regexp_replace(verzekeraar, '^\s+|\s+$', '', 'g') IN ('zk', 'achmea') THEN 'Zilveren Kruis'
         ELSE regexp_replace(verzekeraar, '^\s+|\s+$', '', 'g') END AS insurer,
        CASE WHEN regexp_full_match(mag_gedeclareerd_worden_datum, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(mag_gedeclareerd_worden_datum AS TIMESTAMP)
             WHEN regexp_full_match(mag_gedeclareerd_worden_datum, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(mag_gedeclareerd_worden_datum, '%d-%m-%Y') END AS approval
    FROM invoiced_deals i LEFT JOIN created c USING (deal_id)
),
policy_c AS (
    SELECT deal_id, insurer, created, approval,
        CASE WHEN approval IS NOT NULL THEN
                 CASE WHEN contains(lower(coalesce(hoeveelheid_begeleiding, '')), 'volledig')
                        OR contains(lower(coalesce(hoeveelheid_begeleiding, '')), '100') THEN 'Volledig'
                      ELSE 'Deel/Dropout' END
             WHEN contains(lower(coalesce(status_bucket, '')), 'verloren') THEN 'Verloren (Niet declarabel)'
             ELSE 'Lopende Pipeline' END AS status,
        approval IS NOT NULL AS is_billable,
        CAST(floor(date_diff('second', created, approval) / 86400.0) AS BIGINT) AS days_to_approval,
        CASE WHEN regexp_full_match(regexp_replace(geboortejaar, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
             THEN 2026 - CAST(regexp_replace(geboortejaar, '^\s+|\s+$', '', 'g') AS INTEGER) END AS age
    FROM rows
),
classified AS (
    SELECT deal_id, insurer, created, approval, status, is_billable,
        CASE status WHEN 'Volledig' THEN 205.0 WHEN 'Deel/Dropout' THEN 102.5 ELSE 0.0 END AS value,
        days_to_approval, CAST(age AS INTEGER) AS age
    FROM policy_c
),
default_insurers AS (
    SELECT insurer FROM (SELECT insurer, count(*) AS n FROM classified GROUP BY insurer)
    ORDER BY n DESC, insurer LIMIT 10
),
selected AS (
    SELECT * FROM classified
    WHERE is_billable AND CAST(created AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2026-01-31'
      AND insurer IN (SELECT insurer FROM default_insurers)
)
SELECT row_number() OVER (ORDER BY created DESC NULLS LAST, deal_id, insurer, status, approval NULLS FIRST) AS position, deal_id, insurer, status, value,
    created, approval
FROM selected
