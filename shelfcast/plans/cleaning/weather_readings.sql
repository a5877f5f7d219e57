-- One weather row per date and trimmed city, with its gaps unfilled.
SELECT * REPLACE (strip(city) AS city)
FROM external_factors AS raw
QUALIFY row_number() OVER (PARTITION BY date, strip(raw.city) ORDER BY raw.city) = 1
