-- Lines, orders, units and revenue per day and exact item name.
SELECT CAST(order_date AS DATE) AS sales_date, item_name,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(qty) AS BIGINT) AS units,
       sum(total_item_cost) AS revenue
FROM order_facts
GROUP BY 1, 2
