-- The first four reasons that apply to each of today's rows.
WITH aged AS (
    SELECT *, max(date) OVER () - date AS age FROM feature_table_build
), categories AS (
    SELECT category, avg(corrected_demand) AS usual_demand,
           avg(temp_c) FILTER (age <= 60) AS usual_temp
    FROM aged GROUP BY category
), promotion AS (
    SELECT round(100 * (avg(corrected_demand) FILTER (promotion_flag = 1)
           / nullif(avg(corrected_demand) FILTER (promotion_flag = 0), 0) - 1), 9) AS lift
    FROM aged WHERE age <= 60
), today AS (
    SELECT *, (SELECT lift FROM promotion) AS lift,
           round(100 * (coalesce(lag_1, usual_demand)
                        / nullif(coalesce(lag_7, usual_demand), 0) - 1), 9) AS growth
    FROM aged LEFT JOIN categories USING (category) WHERE age = 0
), listed AS (
    SELECT store_id, product_id, list_filter([
        if(promotion_flag = 1 AND lift > 0,
           'Promotion active (+' || round_even(lift, 0)::BIGINT || '% typical demand lift)', NULL),
        if(weekend_flag = 1, 'Weekend approaching', NULL),
        if(growth > 10,
           'Recent sales growth (+' || round_even(growth, 0)::BIGINT || '% vs last week)', NULL),
        if(festival_flag = 1, 'Local festival', NULL),
        if(holiday = 1, 'Public holiday', NULL),
        if(temp_c - usual_temp > 2 + 1e-9, 'Temperature above seasonal average', NULL),
        if(days_of_inventory < 3 - 1e-9, 'Less than 3 days of inventory remaining', NULL)
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM today
)
SELECT store_id, product_id, if(len(reasons) = 0, 'Demand pattern in line with recent history',
                                array_to_string(reasons[1:4], ', ')) AS reason
FROM listed
