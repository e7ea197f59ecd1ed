-- Validity: fact lines costing less than zero.
SELECT CAST(count(*) FILTER (WHERE total_item_cost < 0) AS BIGINT) AS violations,
       count(*) FILTER (WHERE total_item_cost < 0) = 0 AS passed
FROM order_facts
