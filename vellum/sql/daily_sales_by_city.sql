-- Orders and revenue per day and current city of the customer.
SELECT CAST(o.order_date AS DATE) AS sales_date, c.city,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders,
       sum(o.total_item_cost) AS total_revenue
FROM order_facts o
JOIN customer_versions c ON o.customer_id = c.customer_id AND c.is_current
GROUP BY 1, 2
