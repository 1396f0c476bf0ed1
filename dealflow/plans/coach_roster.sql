-- Coaches that can be chosen in the territory report, in code-point order.
SELECT CAST(row_number() OVER (ORDER BY coach) AS INTEGER) AS position, coach FROM (
    SELECT coach FROM postcode_areas WHERE coach IS NOT NULL
    UNION
    SELECT overnemende_coach FROM postcode_areas WHERE overnemende_coach IS NOT NULL
)
