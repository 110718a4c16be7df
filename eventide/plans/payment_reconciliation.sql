-- Orders and payments side by side, whichever of the two is missing.
WITH paid AS (
    SELECT order_id, count(*) AS payments, min(pay_time) AS first_pay_time, max(pay_time) AS last_pay_time
    FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id
)
SELECT coalesce(o.order_id, p.order_id) AS order_id, amount, currency, order_time, coalesce(payments, 0) AS payments,
       first_pay_time, last_pay_time,
       CASE WHEN o.order_id IS NULL THEN 'no order' WHEN p.order_id IS NULL THEN 'unpaid'
            WHEN payments = 1 THEN 'paid' ELSE 'paid again' END AS status
FROM shop_orders o FULL JOIN paid p ON o.order_id = p.order_id
