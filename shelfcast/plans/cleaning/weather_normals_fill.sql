-- Missing temperatures from the normal of the nearest month; of two, the earlier one.
SELECT date, w.city, coalesce(temp_c, avg_temp_c) AS temp_c,
       CASE WHEN w.temp_c IS NOT NULL THEN 'observed'
            WHEN avg_temp_c IS NOT NULL THEN 'normal' ELSE 'none' END AS temp_source,
       n.month AS normal_month
FROM weather_readings AS w
LEFT JOIN climate_normals AS n ON n.city = w.city AND temp_c IS NULL AND avg_temp_c IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY date, w.city
    ORDER BY least(abs(month(date) - n.month), 12 - abs(month(date) - n.month)),
             (month(date) - n.month + 12) % 12
) = 1
