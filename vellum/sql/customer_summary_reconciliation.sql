-- Customers whose stored summary disagrees with the recomputed one.
WITH src AS (
    SELECT c.customer_id, c.name, sum(o.total_item_cost) AS total_spent,
           CAST(sum(o.qty) AS BIGINT) AS total_items_bought,
           min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date,
           TRUE AS in_f
    FROM order_facts o
    JOIN customer_versions c ON o.customer_id = c.customer_id AND c.is_current
    GROUP BY c.customer_id, c.name),
st AS (SELECT *, TRUE AS in_s FROM customer_summary_prior),
j AS (
    SELECT st.customer_id AS s_id, st.name AS s_name, src.customer_id AS f_id,
           src.name AS f_name, st.total_spent AS stored_spent, src.total_spent AS source_spent,
           st.total_items_bought AS stored_items, src.total_items_bought AS source_items,
           st.first_order_date AS s_first, src.first_order_date AS f_first,
           st.last_order_date AS s_last, src.last_order_date AS f_last, in_s, in_f
    FROM st FULL OUTER JOIN src ON st.customer_id = src.customer_id AND st.name = src.name)
SELECT CASE WHEN in_s THEN s_id ELSE f_id END AS customer_id,
       CASE WHEN in_s THEN s_name ELSE f_name END AS name,
       CASE WHEN in_s AND in_f THEN 'differs' WHEN in_f THEN 'missing_in_summary'
            ELSE 'extra_in_summary' END AS status,
       stored_spent, source_spent, stored_items, source_items
FROM j
WHERE NOT (in_s AND in_f)
   OR stored_items IS DISTINCT FROM source_items
   OR s_first IS DISTINCT FROM f_first
   OR s_last IS DISTINCT FROM f_last
   OR abs(stored_spent - source_spent) > 0.005
   OR (stored_spent IS NULL) <> (source_spent IS NULL)
