-- Distinct stripped package names, each its own label.
SELECT DISTINCT regexp_replace(pakketnaam, '^\s+|\s+$', '', 'g') AS package,
    regexp_replace(pakketnaam, '^\s+|\s+$', '', 'g') AS label
FROM package_names
WHERE coalesce(regexp_replace(pakketnaam, '^\s+|\s+$', '', 'g'), '') <> ''
