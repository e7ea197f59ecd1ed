-- Every fact line paired with every current dimension row of its customer.
SELECT o.order_id, o.customer_id, o.item_name, o.price, o.qty, o.total_item_cost, o.order_date,
       c.name, c.email, c.city, c.country
FROM order_facts o
JOIN customer_versions c ON o.customer_id = c.customer_id AND c.is_current
