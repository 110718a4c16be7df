-- Counting down by one while the result is above 0, in closed form.
SELECT order_id, amount, CASE WHEN amount > 0 THEN 0 ELSE amount - 1 END AS result, greatest(amount, 1) AS rounds
FROM shop_orders
