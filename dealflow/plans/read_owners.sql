-- Owner id to display name; an empty name is null.
SELECT owner_id,
    nullif(regexp_replace(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), '^\s+|\s+$', '', 'g'), '') AS owner_name
FROM owners
