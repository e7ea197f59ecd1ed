-- Orders and revenue per calendar day of the order-line facts.
SELECT CAST(order_date AS DATE) AS sales_date,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       sum(total_item_cost) AS total_revenue
FROM order_facts
GROUP BY 1
