-- Moves between funnel phases per month and phase pair, from the stage entry times
-- (hs_v2_date_entered_<stage>) of each extracted deal. Entries are ordered by time, then
-- phase order, then stage id; a move is an entry whose phase differs from the previous one.
-- CRM times: outer white space removed; blank/nan/none/nat are missing; all digits are epoch
-- milliseconds (up to year 9999); ISO text with optional zone (UTC if none); then month-first
-- mm-dd-yyyy, then day-first dd-mm-yyyy. A key repeated within one map keeps its first entry.
WITH read_deals AS (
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
    FROM deals
    WHERE deal_id IS NOT NULL
),
first_copy AS (
    SELECT * FROM read_deals
    WHERE createdate >= TIMESTAMP '2025-03-01' AND createdate < TIMESTAMP '2026-02-01'
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY page_id, page_pos) = 1
),
kv AS (
    SELECT deal_id, unnest(map_entries(properties)) AS e,
        unnest(generate_series(1, len(map_entries(properties)))) AS pos
    FROM first_copy
),
first_kv AS (
    SELECT deal_id, e.key AS key, regexp_replace(e.value, '^\s+|\s+$', '', 'g') AS v
    FROM kv
    QUALIFY row_number() OVER (PARTITION BY deal_id, e.key ORDER BY pos) = 1
),
entries AS (
    SELECT deal_id, substr(key, length('hs_v2_date_entered_') + 1) AS stage,
        CASE
            WHEN v IS NULL OR lower(v) IN ('', 'nan', 'none', 'nat') THEN NULL
            WHEN regexp_full_match(v, '[0-9]+') THEN
                CASE WHEN try_cast(v AS HUGEINT) <= 253402300799999 THEN make_timestamp(CAST(v AS BIGINT) * 1000) END
            WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?')
                THEN try_cast(v AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            WHEN regexp_full_match(v, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                THEN coalesce(try_strptime(v, '%m-%d-%Y'), try_strptime(v, '%d-%m-%Y'))
        END AS entered_at
    FROM first_kv
    WHERE starts_with(key, 'hs_v2_date_entered_')
),
stage_phase(stage, phase_order, phase) AS (VALUES
    ('114855767', 0, 'Warme aanvraag'),
    ('15415582', 1, 'Informatie aangevraagd'),
    ('15415583', 2, 'Gebeld, geen gehoor'),
    ('15415584', 3, 'Bereikt, later terugbellen'),
    ('114803327', 4, 'Bereikt, belafspraak ingepland'),
    ('15413222', 5, 'Intake gepland'),
    ('15413223', 6, 'In begeleiding'),
    ('15413630', 7, 'Tijdelijk stoppen (50%)'),
    ('15413631', 8, 'Start later'),
    ('15413226', 9, 'Afgesloten / Gewonnen'),
    ('15413632', 10, 'Geen interesse / Verloren'),
    ('25956255', 10, 'Geen interesse / Verloren')
),
steps AS (
    SELECT e.deal_id, e.stage, e.entered_at, p.phase AS to_phase, p.phase_order AS to_order,
        lag(p.phase) OVER w AS from_phase, lag(p.phase_order) OVER w AS from_order
    FROM entries e JOIN stage_phase p USING (stage)
    WHERE e.entered_at IS NOT NULL
    WINDOW w AS (PARTITION BY e.deal_id ORDER BY e.entered_at, p.phase_order, e.stage)
)
SELECT CAST(date_trunc('month', entered_at) AS DATE) AS month, from_phase, to_phase,
    to_order > from_order AS forward, count(*) AS moves
FROM steps
WHERE from_phase IS NOT NULL AND from_phase <> to_phase
GROUP BY month, from_phase, to_phase, from_order, to_order
ORDER BY month, from_order, to_order
