-- Postcode areas with numeric coordinates and four-digit postcode; rows without coordinates dropped.
WITH areas AS (
    SELECT postcodevlak, nullif(regexp_extract(postcodevlak, '[0-9]{4}'), '') AS pc4, woonplaats,
        try_cast(regexp_replace(replace(replace(lat, ',', '.'), ';', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) AS lat,
        try_cast(regexp_replace(replace(replace(long, ',', '.'), ';', ''), '^\s+|\s+$', '', 'g') AS DOUBLE) AS long,
        coach, bonus_coach, resterende_coach, overnemende_coach, resterend_pakket
    FROM postcode_areas
)
SELECT * FROM areas WHERE lat IS NOT NULL AND long IS NOT NULL
