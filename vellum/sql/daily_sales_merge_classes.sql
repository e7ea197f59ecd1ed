-- The daily sales upsert, row by row: matched, source-only and target-only days.
WITH s AS (
    SELECT CAST(order_date AS DATE) AS sales_date,
           CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
           sum(total_item_cost) AS total_revenue, TRUE AS in_s
    FROM order_facts GROUP BY 1),
t AS (SELECT *, TRUE AS in_t FROM daily_sales_prior)
SELECT coalesce(t.sales_date, s.sales_date) AS sales_date,
       CASE WHEN t.in_t AND s.in_s THEN 'matched' WHEN s.in_s THEN 'source_only'
            ELSE 'target_only' END AS merge_class,
       t.total_orders AS target_orders, t.total_revenue AS target_revenue,
       s.total_orders AS source_orders, s.total_revenue AS source_revenue
FROM t FULL OUTER JOIN s ON t.sales_date = s.sales_date
