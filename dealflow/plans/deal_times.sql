-- Every timestamp-like property of every landed deal row, parsed to UTC.
-- CRM times: outer white space removed; blank/nan/none/nat are missing; all digits are epoch
-- milliseconds (up to year 9999); ISO text with optional zone (UTC if none); then month-first
-- mm-dd-yyyy, then day-first dd-mm-yyyy.

-- A key repeated within one map keeps its first entry.
WITH kv AS (
    SELECT deal_id, page_id, page_pos, unnest(map_entries(properties)) AS e,
        unnest(generate_series(1, len(map_entries(properties)))) AS pos
    FROM deals
)
SELECT deal_id, page_id, page_pos, e.key AS property, e.value AS raw,
    CASE
            WHEN regexp_replace(e.value, '^\s+|\s+$', '', 'g') IS NULL OR lower(regexp_replace(e.value, '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none', 'nat') THEN NULL
            WHEN regexp_full_match(regexp_replace(e.value, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN
                CASE WHEN try_cast(regexp_replace(e.value, '^\s+|\s+$', '', 'g') AS HUGEINT) <= 253402300799999 THEN make_timestamp(CAST(regexp_replace(e.value, '^\s+|\s+$', '', 'g') AS BIGINT) * 1000) END
            WHEN regexp_full_match(regexp_replace(e.value, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?')
                THEN try_cast(regexp_replace(e.value, '^\s+|\s+$', '', 'g') AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            WHEN regexp_full_match(regexp_replace(e.value, '^\s+|\s+$', '', 'g'), '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                THEN coalesce(try_strptime(regexp_replace(e.value, '^\s+|\s+$', '', 'g'), '%m-%d-%Y'), try_strptime(regexp_replace(e.value, '^\s+|\s+$', '', 'g'), '%d-%m-%Y'))
        END AS ts
FROM kv
WHERE e.key IN ('createdate', 'closedate', 'datum_ig')
   OR starts_with(e.key, 'hs_v2_date_entered_') OR starts_with(e.key, 'hs_v2_date_exited_')
QUALIFY row_number() OVER (PARTITION BY deal_id, page_id, page_pos, e.key ORDER BY pos) = 1
