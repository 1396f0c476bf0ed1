-- Contacts referenced by an extracted deal, last landed copy winning.
-- CRM times: outer white space removed; blank/nan/none/nat are missing; all digits are epoch
-- milliseconds (up to year 9999); ISO text with optional zone (UTC if none); then month-first
-- mm-dd-yyyy, then day-first dd-mm-yyyy.

WITH windowed AS (
    SELECT deal_id, page_id, page_pos, properties,
        CASE
            WHEN regexp_replace(properties['createdate'], '^\s+|\s+$', '', 'g') IS NULL OR lower(regexp_replace(properties['createdate'], '^\s+|\s+$', '', 'g')) IN ('', 'nan', 'none', 'nat') THEN NULL
            WHEN regexp_full_match(regexp_replace(properties['createdate'], '^\s+|\s+$', '', 'g'), '[0-9]+') THEN
                CASE WHEN try_cast(regexp_replace(properties['createdate'], '^\s+|\s+$', '', 'g') AS HUGEINT) <= 253402300799999 THEN make_timestamp(CAST(regexp_replace(properties['createdate'], '^\s+|\s+$', '', 'g') AS BIGINT) * 1000) END
            WHEN regexp_full_match(regexp_replace(properties['createdate'], '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?')
                THEN try_cast(regexp_replace(properties['createdate'], '^\s+|\s+$', '', 'g') AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            WHEN regexp_full_match(regexp_replace(properties['createdate'], '^\s+|\s+$', '', 'g'), '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                THEN coalesce(try_strptime(regexp_replace(properties['createdate'], '^\s+|\s+$', '', 'g'), '%m-%d-%Y'), try_strptime(regexp_replace(properties['createdate'], '^\s+|\s+$', '', 'g'), '%d-%m-%Y'))
        END AS createdate
    FROM deals WHERE deal_id IS NOT NULL
),
read_deals AS (
    SELECT deal_id, createdate, properties FROM windowed
    WHERE createdate >= TIMESTAMP '2025-03-01' AND createdate < TIMESTAMP '2026-02-01'
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY page_id, page_pos) = 1
),
wanted AS (
    SELECT DISTINCT properties['record_id_contactpersoon'] AS contact_id FROM read_deals
    WHERE lower(coalesce(regexp_replace(properties['record_id_contactpersoon'], '^\s+|\s+$', '', 'g'), ''))
        NOT IN ('', 'nan', 'none')
)
SELECT contact_id, properties['aangebracht_door'] AS aangebracht_door, properties['zip'] AS zip,
    properties['geslacht'] AS geslacht
FROM contacts WHERE contact_id IN (SELECT contact_id FROM wanted)
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY page_id DESC, page_pos DESC) = 1
