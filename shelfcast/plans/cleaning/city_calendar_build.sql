-- Every city's days through the week after the ledger's last, with their special days.
WITH city_days AS (
    SELECT city, unnest(generate_series(
        (SELECT min(date) FROM inventory), (SELECT max(date) + 7 FROM inventory), INTERVAL 1 DAY
    ))::DATE AS date
    FROM (SELECT DISTINCT strip(city) AS city FROM stores WHERE city IS NOT NULL)
)
SELECT date, city, coalesce(is_holiday, 0) AS holiday, coalesce(is_festival, 0) AS festival,
       (isodow(date) >= 6)::INT AS weekend, label
FROM city_days LEFT JOIN holiday_calendar USING (date)
