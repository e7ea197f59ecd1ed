-- Revenue per city of the customer version valid when each order was placed.
WITH lines AS (
    SELECT row_number() OVER () AS rid, *
    FROM order_facts
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
valid AS (
    SELECT l.rid, v.city,
           row_number() OVER (PARTITION BY l.rid
                              ORDER BY v.start_date DESC, v.city ASC NULLS LAST) AS rn
    FROM lines l
    JOIN customer_versions v
      ON v.customer_id = l.customer_id AND v.start_date <= l.order_date
     AND (v.end_date IS NULL OR l.order_date < v.end_date))
SELECT p.city, CAST(count(DISTINCT l.order_id) AS BIGINT) AS total_orders,
       sum(l.total_item_cost) AS total_revenue
FROM lines l
LEFT JOIN (SELECT rid, city FROM valid WHERE rn = 1) p ON p.rid = l.rid
GROUP BY p.city
