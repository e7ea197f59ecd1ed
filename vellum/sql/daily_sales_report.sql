-- The stored daily sales table by date, NULL dates last.
SELECT sales_date, total_orders, total_revenue
FROM daily_sales_prior
ORDER BY sales_date ASC NULLS LAST
