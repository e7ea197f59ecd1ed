WITH baskets AS (
    SELECT DISTINCT order_id, item_name FROM order_facts WHERE order_id IS NOT NULL AND item_name IS NOT NULL),
items AS (SELECT item_name, count(*) AS orders FROM baskets GROUP BY 1),
pairs AS (
    SELECT a.item_name AS item_a, b.item_name AS item_b, count(*) AS orders_together
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.item_name < b.item_name GROUP BY 1, 2)
SELECT item_a, item_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM baskets)::DOUBLE / (a.orders * b.orders) AS lift
FROM pairs JOIN items a ON a.item_name = item_a JOIN items b ON b.item_name = item_b
