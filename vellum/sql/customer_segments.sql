WITH totals AS (
  SELECT customer_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS orders,
         round(sum(total_item_cost::DECIMAL(38, 6)), 2) AS total_spent
  FROM order_facts WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, last_order_date, orders, total_spent::DOUBLE AS total_spent,
       1 + 5 * (rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1) // count(*) OVER () AS recency,
       1 + 5 * (rank() OVER (ORDER BY orders NULLS FIRST) - 1) // count(*) OVER () AS frequency,
       1 + 5 * (rank() OVER (ORDER BY total_spent NULLS FIRST) - 1) // count(*) OVER () AS monetary
FROM totals
