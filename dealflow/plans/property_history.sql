-- Recorded changes of the guidance-amount property, with parsed change times.
-- CRM times: outer white space removed; blank/nan/none/nat are missing; all digits are epoch
-- milliseconds (up to year 9999); ISO text with optional zone (UTC if none); then month-first
-- mm-dd-yyyy, then day-first dd-mm-yyyy.

SELECT deal_id, value, changed_at,
    CASE
            WHEN regexp_replace(changed_at, '^\s+|\s+$', '', 'g') IS NULL OR lower(regexp_replace(changed_at, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none', 'nat') THEN NULL
            WHEN regexp_full_match(regexp_replace(changed_at, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN
                CASE WHEN try_cast(regexp_replace(changed_at, '^\s+|\s+$', '', 'g') AS HUGEINT) <= 253402300799999 THEN make_timestamp(CAST(regexp_replace(changed_at, '^\s+|\s+$', '', 'g') AS BIGINT) * 1000) END
            WHEN regexp_full_match(regexp_replace(changed_at, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?')
                THEN try_cast(regexp_replace(changed_at, '^\s+|\s+$', '', 'g') AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            WHEN regexp_full_match(regexp_replace(changed_at, '^\s+|\s+$', '', 'g'), '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                THEN coalesce(try_strptime(regexp_replace(changed_at, '^\s+|\s+$', '', 'g'), '%m-%d-%Y'), try_strptime(regexp_replace(changed_at, '^\s+|\s+$', '', 'g'), '%d-%m-%Y'))
        END AS changed_ts
FROM deal_history WHERE property = 'hoeveelheid_begeleiding'
