-- Missing temperatures on the line between the nearest readings of the same city.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY date) AS i FROM weather_readings
), known AS (
    SELECT city, i, temp_c FROM numbered WHERE temp_c IS NOT NULL
)
SELECT w.date, w.city,
       coalesce(w.temp_c, a.temp_c + (b.temp_c - a.temp_c) * (w.i - a.i) / (b.i - a.i),
                a.temp_c, b.temp_c) AS temp_c,
       rain_mm, holiday, festival, weekend, local_event, (w.temp_c IS NULL)::INT AS is_imputed_temp
FROM numbered AS w
ASOF LEFT JOIN known AS a ON a.city = w.city AND a.i < w.i
ASOF LEFT JOIN known AS b ON b.city = w.city AND b.i > w.i
