WITH lines AS (
    SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, total_item_cost,
           CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
    FROM order_facts WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) AS active_customers, sum(total_item_cost) AS revenue
FROM lines JOIN sizes USING (cohort_month)
GROUP BY 1, 2
