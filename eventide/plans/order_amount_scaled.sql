-- Order amounts scaled by 31.
SELECT order_id, amount, amount * 31.0 AS scaled_amount FROM shop_orders
