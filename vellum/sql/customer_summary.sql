-- Lifetime totals per customer and current name, over facts joined to current rows.
SELECT c.customer_id, c.name,
       sum(o.total_item_cost) AS total_spent,
       CAST(sum(o.qty) AS BIGINT) AS total_items_bought,
       min(o.order_date) AS first_order_date,
       max(o.order_date) AS last_order_date
FROM order_facts o
JOIN customer_versions c ON o.customer_id = c.customer_id AND c.is_current
GROUP BY c.customer_id, c.name
