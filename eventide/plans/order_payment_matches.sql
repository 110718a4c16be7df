-- Orders joined to payments within one hour either side of the order time.
WITH matches AS (
    SELECT o.order_id, o.product_name, make_timestamp(epoch_us(o.order_time)) AS order_time, p.pay_type,
           make_timestamp(epoch_us(p.pay_time)) AS pay_time,
           (epoch_us(p.pay_time) - epoch_us(o.order_time)) / 1000000.0 AS delay_seconds
    FROM shop_orders o JOIN order_payments p ON o.order_id = p.order_id
     AND p.pay_time BETWEEN o.order_time - INTERVAL 1 HOUR AND o.order_time + INTERVAL 1 HOUR
)
SELECT * FROM matches
