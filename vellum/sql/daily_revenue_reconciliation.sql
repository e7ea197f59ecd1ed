-- Days where the stored daily sales disagree with totals recomputed from the facts.
WITH f AS (
    SELECT CAST(order_date AS DATE) AS sales_date,
           CAST(count(DISTINCT order_id) AS BIGINT) AS fact_orders,
           sum(total_item_cost) AS fact_revenue, TRUE AS in_f
    FROM order_facts WHERE order_date IS NOT NULL GROUP BY 1),
s AS (
    SELECT sales_date, total_orders AS stored_orders, total_revenue AS stored_revenue,
           TRUE AS in_s
    FROM daily_sales_prior WHERE sales_date IS NOT NULL),
j AS (SELECT coalesce(s.sales_date, f.sales_date) AS sales_date, s.*, f.*
      FROM s FULL OUTER JOIN f ON s.sales_date = f.sales_date)
SELECT sales_date,
       CASE WHEN in_s AND in_f THEN 'differs' WHEN in_f THEN 'missing_in_gold'
            ELSE 'extra_in_gold' END AS status,
       stored_orders, stored_revenue, fact_orders, fact_revenue
FROM j
WHERE NOT (in_s AND in_f)
   OR stored_orders IS DISTINCT FROM fact_orders
   OR abs(stored_revenue - fact_revenue) > 0.005
   OR (stored_revenue IS NULL) <> (fact_revenue IS NULL)
