-- Fact lines whose customer has no current dimension row, per customer id.
SELECT customer_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders, sum(total_item_cost) AS revenue
FROM order_facts o
WHERE customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM customer_versions c
                  WHERE c.is_current AND c.customer_id = o.customer_id)
GROUP BY customer_id
