-- Each event with its customer's sorted order keys, the event id appended.
WITH lists AS (SELECT o_custkey, list_sort(list(o_orderkey)) AS keys FROM orders GROUP BY o_custkey)
SELECT e.event_id, e.user_id, list_append(coalesce(l.keys, []), e.event_id) AS order_keys
FROM events e LEFT JOIN lists l ON l.o_custkey = e.user_id
