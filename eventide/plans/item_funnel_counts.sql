-- Per item: views, carts, favourites, buys, distinct buyers and buys per view.
SELECT item_id,
       count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'cart') AS carts,
       count(*) FILTER (WHERE behavior = 'fav') AS favs,
       count(*) FILTER (WHERE behavior = 'buy') AS buys,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS distinct_buyers,
       CASE WHEN count(*) FILTER (WHERE behavior = 'pv') > 0
            THEN count(*) FILTER (WHERE behavior = 'buy') / count(*) FILTER (WHERE behavior = 'pv') END AS buy_rate
FROM user_behavior GROUP BY item_id
