-- (order_id, item_name) pairs on several fact lines.
WITH d AS (
    SELECT order_id, item_name, qty, count(*) AS copies
    FROM order_facts
    WHERE order_id IS NOT NULL AND item_name IS NOT NULL
    GROUP BY order_id, customer_id, item_name, price, qty, total_item_cost, order_date,
             loaded_at)
SELECT order_id, item_name, CAST(sum(copies) AS BIGINT) AS lines,
       CAST(sum(qty * copies) AS BIGINT) AS units,
       CAST(sum(copies) - count(*) AS BIGINT) AS exact_repeats
FROM d
GROUP BY order_id, item_name
HAVING sum(copies) > 1
