-- Orders converted with the exchange rate in force at the order time.
WITH judged AS (
    SELECT o.*, (SELECT r FROM currency_rates r WHERE r.currency = o.currency AND r.rate_time <= o.order_time
                 ORDER BY r.rate_time DESC, r.rate DESC LIMIT 1) AS r
    FROM shop_orders o WHERE o.currency IS NOT NULL
)
SELECT order_id, currency, amount, r.rate AS rate, make_timestamp(epoch_us(r.rate_time)) AS rate_time,
       amount * r.rate AS base_amount
FROM judged WHERE r IS NOT NULL
