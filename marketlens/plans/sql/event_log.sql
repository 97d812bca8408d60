-- The calendar-shifted event log (state_city nodes, as_of 2026-05-31), one row per event.
WITH sellers_n AS (
    SELECT seller_id,
           coalesce(regexp_replace(seller_state, '^\s+|\s+$', '', 'g'), 'nan') || '|' ||
           coalesce(lower(regexp_replace(seller_city, '^\s+|\s+$', '', 'g')), 'nan') AS node_key
    FROM shop_sellers
),
lines_o AS (SELECT *, row_number() OVER () AS _ord FROM order_lines),
first_seller AS (SELECT order_id, arg_min_null(seller_id, _ord) AS seller_id FROM lines_o GROUP BY 1),
order_ev AS (
    SELECT 'order_item' AS event_type, 'order' AS kind,
           l.order_id || ':' || CAST(l.order_item_id AS VARCHAR) AS natural_id, s.node_key, l.seller_id,
           CASE WHEN o.order_id IS NOT NULL THEN coalesce(o.order_purchase_timestamp, TIMESTAMP '2017-01-01')
                ELSE coalesce(l.shipping_limit_date, TIMESTAMP '2017-01-01') END AS ts
    FROM order_lines l JOIN sellers_n s ON s.seller_id = l.seller_id
    LEFT JOIN shop_orders o ON o.order_id = l.order_id
),
reviews_o AS (SELECT *, row_number() OVER () AS _ord FROM order_reviews),
first_rev AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY _ord) AS _rn FROM reviews_o)
    WHERE _rn = 1
),
review_ev AS (
    SELECT 'review_created' AS event_type, 'review' AS kind, r.review_id AS natural_id, s.node_key,
           f.seller_id, coalesce(r.review_creation_date, TIMESTAMP '2017-01-01') AS ts
    FROM first_rev r JOIN first_seller f ON f.order_id = r.order_id JOIN sellers_n s ON s.seller_id = f.seller_id
),
ev AS (SELECT * FROM order_ev UNION ALL SELECT * FROM review_ev),
shift AS (
    SELECT CAST(DATE '2026-05-31' - CAST(greatest(max(ts), TIMESTAMP '2016-01-01') AS DATE) AS INTEGER) AS shift_days
    FROM ev
)
