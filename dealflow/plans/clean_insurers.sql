-- Canonical insurer name per invoiced row: stripped, then whole-value renames.
SELECT deal_id, verzekeraar,
    CASE WHEN regexp_replace(verzekeraar, '^\s+|\s+$', '', 'g') IS NULL
              OR regexp_replace(verzekeraar, '^\s+|\s+$', '', 'g') IN ('', 'nan', 'None') THEN 'Onbekend'
         WHEN regexp_replace(verzekeraar, '^\s+|\s+$', '', 'g') = 'univé' THEN 'Unive'
         WHEN regexp_replace(verzekeraar, '^\s+|\s+$', '', 'g') IN ('zk', 'achmea') THEN 'Zilveren Kruis'
         ELSE regexp_replace(verzekeraar, '^\s+|\s+$', '', 'g') END AS insurer
FROM invoiced_deals
