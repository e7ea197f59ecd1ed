-- The stored daily sales upserted with the totals of all facts.
WITH s AS (
    SELECT CAST(order_date AS DATE) AS sales_date,
           CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
           sum(total_item_cost) AS total_revenue, TRUE AS in_s
    FROM order_facts GROUP BY 1)
SELECT CASE WHEN s.in_s THEN s.sales_date ELSE t.sales_date END AS sales_date,
       CASE WHEN s.in_s THEN s.total_orders ELSE t.total_orders END AS total_orders,
       CASE WHEN s.in_s THEN s.total_revenue ELSE t.total_revenue END AS total_revenue
FROM daily_sales_prior t FULL OUTER JOIN s ON t.sales_date = s.sales_date
