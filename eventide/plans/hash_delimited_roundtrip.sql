-- The orders exactly as stored.
SELECT order_id, product_name, amount, currency, make_timestamp(epoch_us(order_time)) AS order_time FROM shop_orders
