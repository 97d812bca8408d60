"""DuckDB statements that state exactly what several jobs return; the tests compare them.

Each constant is the full statement for one job, over views named like the raw
tables. File order is the scan order of a view (``row_number() OVER ()``). The shared
fragments live in ``plans/sql``.
"""

from __future__ import annotations

from .sql import compose, fragment

_KPI = ("first_reviews_labelled", "daily_category_metrics")
_TOTALS = (*_KPI, "category_totals")

DAILY_KPI_RECOMPUTE = compose(*_KPI, select="SELECT * FROM daily_category_metrics")

REVIEW_LABELS_BATCH = compose("first_reviews_labelled", select="""
SELECT review_id, review_score, sentiment, confidence, voc_category FROM labelled""")

REVIEW_DEDUPE_FIRST = compose("first_reviews_labelled", select="""
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp FROM first_rows""")

REVIEW_DEDUPE_LATEST = """
WITH ordered AS (SELECT *, row_number() OVER () AS _ord FROM order_reviews)
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY review_id
                                   ORDER BY review_creation_date DESC NULLS LAST, _ord) AS _rn
      FROM ordered)
WHERE _rn = 1"""

REVIEW_LINE_FACTS = compose("first_reviews_labelled", "review_line_facts",
                            select="SELECT * FROM review_line_facts")

KPI_QUALITY_GATE = compose(*_KPI, select="""
SELECT count(*) AS row_count, count(DISTINCT metric_date) AS days, min(gmv) AS min_gmv,
       min(order_count) AS min_orders,
       count(*) > 0 AND coalesce(min(gmv) >= 0, true) AND coalesce(min(order_count) >= 0, true) AS passed
FROM daily_category_metrics""")

TOP_CATEGORIES_BY_GMV = compose(*_TOTALS, select="""
SELECT CAST(row_number() OVER (ORDER BY gmv DESC, category_name_en) AS INTEGER) AS rank, category_name_en, gmv
FROM category_totals ORDER BY gmv DESC, category_name_en LIMIT 5""")

TOP_CATEGORIES_BY_VOLUME = compose(*_TOTALS, select="""
SELECT CAST(row_number() OVER (ORDER BY units_sold DESC, category_name_en) AS INTEGER) AS rank,
       category_name_en, CAST(units_sold AS BIGINT) AS total
FROM category_totals ORDER BY units_sold DESC, category_name_en LIMIT 5""")

CATEGORY_RATING = compose(*_TOTALS, select="""
SELECT CAST(row_number() OVER (ORDER BY rating, category_name_en) AS INTEGER) AS rank, category_name_en, rating
FROM category_totals WHERE rating IS NOT NULL ORDER BY rating, category_name_en LIMIT 5""")

CATEGORY_SALES = compose(*_KPI, select="""
SELECT 'furniture_home' AS category_name_en, coalesce(sum(gmv), 0) AS gmv,
       CAST(coalesce(sum(order_count), 0) AS BIGINT) AS order_count,
       CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units_sold
FROM daily_category_metrics WHERE category_name_en = 'furniture_home'""")

RECENT_NEGATIVE_CATEGORIES = compose(*_KPI, select="""
, per AS (
    SELECT category_name_en, CAST(sum(negative_review_count) AS BIGINT) AS negatives
    FROM daily_category_metrics
    WHERE metric_date >= (SELECT max(metric_date) FROM daily_category_metrics) - INTERVAL 7 DAY
    GROUP BY 1 HAVING sum(negative_review_count) > 0
)
SELECT CAST(row_number() OVER (ORDER BY negatives DESC, category_name_en) AS INTEGER) AS rank, category_name_en, negatives
FROM per ORDER BY negatives DESC, category_name_en LIMIT 5""")

VOC_BREAKDOWN = compose("first_reviews_labelled", select="""
, win AS (
    SELECT * FROM labelled
    WHERE review_date IS NOT NULL
      AND review_date >= (SELECT max(review_date) FROM labelled) - INTERVAL 30 DAY
)
SELECT voc_category, sentiment, count(*) AS reviews,
       count(*)::DOUBLE / (SELECT count(*) FROM win) AS share
FROM win GROUP BY 1, 2""")

KPI_SUMMARY = compose(*_KPI, select="""
SELECT coalesce(sum(gmv), 0) AS gmv, CAST(coalesce(sum(order_count), 0) AS BIGINT) AS order_count,
       CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units_sold,
       CAST(coalesce(sum(negative_review_count), 0) AS BIGINT) AS negative_review_count,
       sum(CASE WHEN avg_review_score IS NOT NULL THEN avg_review_score * units_sold END)::DOUBLE
         / sum(CASE WHEN avg_review_score IS NOT NULL THEN units_sold END)::DOUBLE AS rating,
       count(DISTINCT metric_date) AS days, count(DISTINCT category_name_en) AS categories
FROM daily_category_metrics""")

GMV_CHANGE_DRIVERS = compose(*_KPI, select="""
, bounds AS (
    SELECT a AS as_of, date_trunc('month', a)::DATE AS cur_start,
           (date_trunc('month', a) - INTERVAL 1 MONTH)::DATE AS prev_start,
           (date_trunc('month', a) - INTERVAL 1 DAY)::DATE AS prev_end
    FROM (SELECT max(metric_date) AS a FROM daily_category_metrics)
),
per AS (
    SELECT m.category_name_en,
           CAST(sum(CASE WHEN m.metric_date BETWEEN b.cur_start AND b.as_of THEN m.gmv ELSE 0 END) AS DECIMAL(26,2)) AS current_gmv,
           CAST(sum(CASE WHEN m.metric_date BETWEEN b.prev_start AND b.prev_end THEN m.gmv ELSE 0 END) AS DECIMAL(26,2)) AS prior_gmv
    FROM daily_category_metrics m, bounds b
    WHERE m.metric_date BETWEEN b.prev_start AND b.as_of
    GROUP BY 1
)
SELECT category_name_en, current_gmv, prior_gmv, CAST(current_gmv - prior_gmv AS DECIMAL(27,2)) AS change,
       CASE WHEN sum(current_gmv - prior_gmv) OVER () <> 0
            THEN (current_gmv - prior_gmv)::DOUBLE / (sum(current_gmv - prior_gmv) OVER ())::DOUBLE END AS share
FROM per""")

NEGATIVE_VS_GMV = compose(*_KPI, select="""
SELECT category_name_en, count(*) AS days,
       CASE WHEN count(*) >= 2 AND stddev_pop(negative_review_count::DOUBLE) > 0 AND stddev_pop(gmv::DOUBLE) > 0
            THEN corr(negative_review_count::DOUBLE, gmv::DOUBLE) END AS r
FROM daily_category_metrics GROUP BY 1""")

CATEGORY_TREND = compose(*_KPI, select="""
, t AS (
    SELECT metric_date, category_name_en, gmv,
           sum(gmv) OVER (PARTITION BY category_name_en ORDER BY metric_date
                          RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS gmv_7d
    FROM daily_category_metrics
)
SELECT metric_date, category_name_en, gmv, gmv_7d FROM t
WHERE metric_date >= (SELECT max(metric_date) FROM daily_category_metrics) - INTERVAL 30 DAY""")

PROMOTION_CANDIDATES = compose(*_TOTALS, select="""
SELECT category_name_en, gmv, rating FROM category_totals
WHERE rating >= (SELECT median(rating) FROM category_totals WHERE rating IS NOT NULL)
  AND gmv::DOUBLE < (SELECT median(gmv::DOUBLE) FROM category_totals)""")

VOC_REVIEW_TEXT = compose("first_reviews_labelled", select="""
SELECT review_id, review_score, review_comment_title, review_comment_message FROM labelled
WHERE voc_category = 'delivery' AND sentiment = 'negative'
ORDER BY review_id LIMIT 20""")

FIRST_COMMENTED_REVIEWS = compose("first_reviews_labelled", select="""
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message FROM first_rows
WHERE review_comment_message IS NOT NULL AND rtrim(review_comment_message, ' ') <> ''
ORDER BY review_id LIMIT 500""")

REVIEWED_ORDERS = compose("first_reviews_labelled", select="""
SELECT DISTINCT l.order_id FROM order_lines l WHERE l.order_id IN (SELECT order_id FROM first_rows)""")

RISING_NEGATIVE_PRODUCTS = compose("first_reviews_labelled", select="""
, a AS (SELECT max(review_date) AS as_of FROM labelled),
neg AS (
    SELECT DISTINCT l.product_id, r.review_id,
           r.review_date >= a.as_of - INTERVAL 30 DAY AS is_recent,
           r.review_date >= a.as_of - INTERVAL 60 DAY AND r.review_date < a.as_of - INTERVAL 30 DAY AS is_prev
    FROM labelled r JOIN order_lines l ON l.order_id = r.order_id, a
    WHERE r.sentiment = 'negative' AND r.review_date IS NOT NULL
),
per AS (
    SELECT product_id, CAST(sum(is_recent::INT) AS BIGINT) AS recent, CAST(sum(is_prev::INT) AS BIGINT) AS previous
    FROM neg WHERE is_recent OR is_prev GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY recent - previous DESC, product_id) AS INTEGER) AS rank,
       product_id, recent, previous, recent - previous AS increase
FROM per WHERE recent > previous ORDER BY recent - previous DESC, product_id LIMIT 10""")

DECLINING_PRODUCTS = """
WITH o AS (
    SELECT order_id, CAST(order_purchase_timestamp AS DATE) AS d FROM shop_orders
    WHERE order_purchase_timestamp IS NOT NULL
),
b AS (
    SELECT a AS as_of, date_trunc('month', a)::DATE AS cur_start,
           (date_trunc('month', a) - INTERVAL 1 MONTH)::DATE AS prev_start,
           (date_trunc('month', a) - INTERVAL 1 DAY)::DATE AS prev_end
    FROM (SELECT max(d) AS a FROM o)
),
per AS (
    SELECT l.product_id,
           CAST(sum(CASE WHEN o.d BETWEEN b.prev_start AND b.prev_end THEN 1 ELSE 0 END) AS BIGINT) AS prior_units,
           CAST(sum(CASE WHEN o.d BETWEEN b.cur_start AND b.as_of THEN 1 ELSE 0 END) AS BIGINT) AS current_units
    FROM order_lines l JOIN o ON o.order_id = l.order_id, b
    GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY prior_units - current_units DESC, product_id) AS INTEGER) AS rank,
       product_id, prior_units, current_units, prior_units - current_units AS drop
FROM per WHERE prior_units > current_units
ORDER BY prior_units - current_units DESC, product_id LIMIT 10"""

REPURCHASE_RATE = """
WITH bo AS (
    SELECT l.product_id, c.customer_unique_id, count(DISTINCT l.order_id) AS n_orders
    FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
    JOIN shop_customers c ON c.customer_id = o.customer_id
    WHERE c.customer_unique_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT product_id, count(*) AS buyers, CAST(sum(CASE WHEN n_orders >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS repeat_buyers,
       sum(CASE WHEN n_orders >= 2 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS rate
FROM bo GROUP BY 1 HAVING count(*) >= 5"""

CUSTOMER_CHURN = """
WITH o AS (
    SELECT c.customer_unique_id, c.customer_state, c.customer_id, o.order_purchase_timestamp AS ts
    FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id
    WHERE o.order_purchase_timestamp IS NOT NULL
),
buyer AS (
    SELECT customer_unique_id, max(ts) AS last_ts,
           arg_min_null(customer_state, (epoch_us(TIMESTAMP '9999-01-01') - epoch_us(ts), customer_id)) AS customer_state
    FROM o GROUP BY 1
),
a AS (SELECT CAST(max(ts) AS DATE) AS as_of FROM o)
SELECT customer_state, count(*) AS buyers,
       CAST(sum(CASE WHEN a.as_of - CAST(last_ts AS DATE) > 180 THEN 1 ELSE 0 END) AS BIGINT) AS churned,
       sum(CASE WHEN a.as_of - CAST(last_ts AS DATE) > 180 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS churn_rate
FROM buyer, a GROUP BY 1"""

SELLER_NODE_KEYS = r"""
SELECT seller_id,
       coalesce(regexp_replace(seller_state, '^\s+|\s+$', '', 'g'), 'nan') || '|' ||
       coalesce(lower(regexp_replace(seller_city, '^\s+|\s+$', '', 'g')), 'nan') AS node_key
FROM shop_sellers"""

ORDER_PRIMARY_SELLER = """
WITH ordered AS (SELECT *, row_number() OVER () AS _ord FROM order_lines)
SELECT order_id, arg_min_null(seller_id, _ord) AS seller_id FROM ordered GROUP BY 1"""

PURCHASE_TIME_REPAIR = """
SELECT order_id, coalesce(order_purchase_timestamp, TIMESTAMP '2017-01-01 00:00:00') AS event_ts,
       order_purchase_timestamp IS NULL AS repaired
FROM shop_orders"""

USAGE_REPORT = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, latency_ms FROM gateway_calls)
SELECT count(*) AS total_requests,
       coalesce(CASE WHEN count(latency_ms) > 0
                     THEN ((20 * sum(latency_ms) + count(latency_ms)) // (2 * count(latency_ms)))::DOUBLE / 10 END,
                0.0) AS avg_latency_ms,
       count(*) AS model_log_rows
FROM r"""

USAGE_BY_ENDPOINT = """
SELECT endpoint, count(DISTINCT request_id) AS requests FROM gateway_calls GROUP BY 1"""

USAGE_BY_PERIOD = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM gateway_calls)
SELECT CAST(date_trunc('day', created_at) AS DATE) AS period_start, endpoint, count(*) AS requests,
       count(*) FILTER (WHERE status = 'error') AS errors,
       count(*) FILTER (WHERE status = 'rejected') AS rejected,
       count(*) FILTER (WHERE cache_hit) AS cache_hits,
       (count(*) FILTER (WHERE cache_hit))::DOUBLE / count(*) AS cache_hit_rate,
       CASE WHEN count(latency_ms) > 0
            THEN ((20 * sum(latency_ms) + count(latency_ms)) // (2 * count(latency_ms)))::DOUBLE / 10 END AS avg_latency_ms
FROM r GROUP BY 1, 2"""

LATENCY_PERCENTILES = """
WITH r AS (SELECT DISTINCT ON (request_id) endpoint, latency_ms FROM gateway_calls),
h AS (SELECT endpoint, latency_ms, count(*) AS n FROM r WHERE latency_ms IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, sum(n) OVER (PARTITION BY endpoint ORDER BY latency_ms) AS cum,
             sum(n) OVER (PARTITION BY endpoint) AS total FROM h)
SELECT endpoint, CAST(max(total) AS BIGINT) AS calls,
       min(latency_ms) FILTER (WHERE cum >= (500 * total + 999) // 1000) AS p50_ms,
       min(latency_ms) FILTER (WHERE cum >= (950 * total + 999) // 1000) AS p95_ms,
       min(latency_ms) FILTER (WHERE cum >= (990 * total + 999) // 1000) AS p99_ms,
       max(latency_ms) AS max_latency_ms
FROM c GROUP BY 1"""

REPEATED_QUESTIONS = r"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM gateway_calls),
q AS (
    SELECT trim(regexp_replace(lower(query_text), '[ \t\n\r\f]+', ' ', 'g')) AS query_text,
           session_id, cache_hit, created_at
    FROM r
),
g AS (
    SELECT query_text, count(*) AS requests, count(DISTINCT session_id) AS sessions,
           count(*) FILTER (WHERE cache_hit) AS cache_hits, min(created_at) AS first_at, max(created_at) AS last_at
    FROM q WHERE query_text IS NOT NULL AND query_text <> '' GROUP BY 1
)
SELECT sha256(query_text) AS query_hash, query_text, requests, sessions, cache_hits, first_at, last_at
FROM g WHERE requests > 1"""

REQUEST_KEY_ATTRIBUTION = """
WITH r AS (SELECT DISTINCT request_id, presented_key FROM gateway_calls),
k AS (SELECT key_hash, id FROM access_keys WHERE is_active)
SELECT r.request_id,
       CASE WHEN r.presented_key IS NULL OR r.presented_key = '' THEN 'missing'
            WHEN k.id IS NOT NULL THEN 'ok' ELSE 'invalid' END AS outcome,
       CASE WHEN r.presented_key IS NULL OR r.presented_key = '' THEN NULL ELSE k.id END AS api_key_id
FROM r LEFT JOIN k ON k.key_hash = sha256(r.presented_key)"""

QUESTION_INTENT = """
WITH r AS (SELECT DISTINCT request_id, agent_type, lower(coalesce(query_text, '')) AS t FROM gateway_calls)
SELECT request_id,
       CASE WHEN agent_type IN ('voc', 'insight', 'md') THEN agent_type
            WHEN regexp_matches(t, '리뷰|voc|불만|배송|품질|감성|부정|후기|평점|고객') THEN 'voc'
            WHEN regexp_matches(t, '원인|kpi|이탈|리포트|요약|전략|전월|추이|액션|분석해') THEN 'insight'
            ELSE 'md' END AS intent
FROM r"""

TOPIC_RETENTION = """
SELECT topic, "partition", "offset" FROM broker_messages
WHERE CASE WHEN topic IN ('order_events', 'review_created') THEN "timestamp" >= TIMESTAMP '2026-06-08 00:00:00' - INTERVAL 7 DAY
           WHEN topic LIKE '%.dlq' THEN "timestamp" >= TIMESTAMP '2026-06-08 00:00:00' - INTERVAL 14 DAY
           ELSE true END"""

TOPIC_MESSAGE_COUNTS = """
SELECT topic, count(*) AS messages FROM broker_messages GROUP BY 1"""

RAW_SNAPSHOT_LOAD = """
SELECT 'category_names' AS table_name, count(*) AS row_count FROM category_names
UNION ALL SELECT 'shop_customers', count(*) FROM shop_customers
UNION ALL SELECT 'shop_sellers', count(*) FROM shop_sellers
UNION ALL SELECT 'shop_products', count(*) FROM shop_products
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'order_payments', count(*) FROM order_payments
UNION ALL SELECT 'order_reviews', count(DISTINCT review_id) FROM order_reviews"""

REVIEW_ANALYSIS_MERGE = compose("first_reviews_labelled", select=""", every_row AS (
    SELECT o.review_id, o.order_id, o.review_score, o._ord, CAST(o.review_creation_date AS DATE) AS review_date,
           CASE WHEN o.review_score IS NULL THEN 'neutral' WHEN o.review_score >= 4 THEN 'positive'
                WHEN o.review_score = 3 THEN 'neutral' ELSE 'negative' END AS sentiment,
           CAST(CASE WHEN o.review_score IS NULL THEN 0.4 WHEN o.review_score >= 4 THEN 0.9
                WHEN o.review_score = 3 THEN 0.6 ELSE 0.9 END AS DECIMAL(4,3)) AS confidence,
           CASE
             WHEN regexp_matches(t, 'entrega|atras|chegou|prazo|correio|demor|nao chegou|não chegou|envio') THEN 'delivery'
             WHEN regexp_matches(t, 'qualidade|quebrad|defeit|danificad|estragad|péssim|pessim|veio errad|ruim') THEN 'quality'
             WHEN regexp_matches(t, 'preço|preco|caro|barato|valor|custo') THEN 'price'
             WHEN regexp_matches(t, 'atendimento|vendedor|suporte|resposta|contato|reclamaç') THEN 'service'
             ELSE 'other' END AS voc_category
    FROM (SELECT *, lower(coalesce(review_comment_title, '') || ' ' || coalesce(review_comment_message, '')) AS t
          FROM ordered) o
)
SELECT review_id, arg_min_null(order_id, _ord) AS order_id, CAST(NULL AS VARCHAR) AS product_id,
       arg_max_null(review_score, _ord) AS review_score, arg_max_null(sentiment, _ord) AS sentiment,
       arg_max_null(voc_category, _ord) AS voc_category, arg_max_null(confidence, _ord) AS confidence,
       arg_max_null(review_date, _ord) AS review_date
FROM every_row GROUP BY 1""")

KPI_QUALITY_RULES = compose(*_KPI, select="""
, days AS (
    SELECT metric_date, count(*) AS row_count, CAST(sum(gmv) AS DECIMAL(18,2)) AS gmv,
           count(*) FILTER (WHERE gmv < 0) AS negative_gmv_rows,
           count(*) FILTER (WHERE order_count <= 0) AS zero_order_rows,
           count(*) FILTER (WHERE negative_review_count > order_count) AS negatives_over_orders_rows,
           count(*) FILTER (WHERE metric_date IS NULL OR category_name_en IS NULL OR gmv IS NULL
                            OR order_count IS NULL OR units_sold IS NULL) AS null_required_rows
    FROM daily_category_metrics GROUP BY metric_date
),
r AS (
    SELECT d.*, p.gmv AS prev_gmv,
           CASE WHEN p.gmv::DOUBLE <> 0 THEN (d.gmv::DOUBLE - p.gmv::DOUBLE) / p.gmv::DOUBLE END AS gmv_change,
           coalesce(sum(d.row_count) OVER (ORDER BY d.metric_date
                                           RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0)::DOUBLE
             / 7 AS row_count_mean
    FROM days d LEFT JOIN days p ON p.metric_date = d.metric_date - 1
),
o AS (
    SELECT *, CASE WHEN row_count_mean > 0 THEN abs(row_count - row_count_mean) / row_count_mean END AS off FROM r
)
SELECT metric_date, row_count, gmv, negative_gmv_rows, zero_order_rows, negatives_over_orders_rows,
       null_required_rows, prev_gmv, gmv_change, row_count_mean,
       CASE WHEN negative_gmv_rows > 0 OR negatives_over_orders_rows > 0 OR null_required_rows > 0
                 OR coalesce(abs(gmv_change) >= 0.8, false) OR coalesce(off > 0.9, false) THEN 'fail'
            WHEN zero_order_rows > 0 OR coalesce(off > 0.5, false) THEN 'warn'
            ELSE 'pass' END AS status
FROM o""")

STREAM_ORDER_SALES = r"""
WITH m AS (
    SELECT *, try_cast(value AS JSON) AS j FROM broker_messages WHERE topic = 'order_events'
),
ok AS (
    SELECT j->>'$.event_id' AS event_id, j->>'$.payload.product_id' AS product_id,
           CAST(j->>'$.payload.price' AS DECIMAL(12,2)) AS price,
           TRY_CAST(j->>'$.payload.freight_value' AS DECIMAL(12,2)) AS freight_value,
           CAST(TRY_CAST(regexp_replace(j->>'$.occurred_at', '(Z|[+-]00:?00)$', '') AS TIMESTAMP) AS DATE) AS sale_date,
           "timestamp", "partition", "offset"
    FROM m
    WHERE json_type(j) = 'OBJECT' AND json_type(j->'$.payload') = 'OBJECT'
      AND j->>'$.event_id' IS NOT NULL AND j->>'$.payload.order_id' IS NOT NULL
      AND json_type(j->'$.payload.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
      AND TRY_CAST(regexp_replace(j->>'$.occurred_at', '(Z|[+-]00:?00)$', '') AS TIMESTAMP) IS NOT NULL
),
first_delivery AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id
                                                ORDER BY "timestamp", "partition", "offset") AS rn FROM ok)
    WHERE rn = 1
),
cat AS (
    SELECT p.product_id,
           min(coalesce(c.product_category_name_english, p.product_category_name, 'unknown')) AS category_name_en
    FROM shop_products p LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
    GROUP BY 1
)
SELECT f.sale_date, coalesce(c.category_name_en, 'unknown') AS category_name_en, count(*) AS order_items,
       CAST(sum(f.price) AS DECIMAL(18,2)) AS gmv, CAST(sum(f.freight_value) AS DECIMAL(18,2)) AS freight
FROM first_delivery f LEFT JOIN cat c ON c.product_id = f.product_id
GROUP BY 1, 2"""

DAILY_CATEGORY_SALES = """
WITH folded AS (
    SELECT order_id, product_id, count(*) AS items, sum(price) AS gmv, sum(freight_value) AS freight
    FROM order_lines GROUP BY 1, 2
),
dates AS (SELECT order_id, CAST(min(order_purchase_timestamp) AS DATE) AS sale_date FROM shop_orders GROUP BY 1),
cat AS (
    SELECT p.product_id,
           min(coalesce(c.product_category_name_english, p.product_category_name, 'unknown')) AS category_name_en
    FROM shop_products p LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
    GROUP BY 1
)
SELECT d.sale_date, coalesce(c.category_name_en, 'unknown') AS category_name_en,
       CAST(sum(f.items) AS BIGINT) AS order_items, count(DISTINCT f.order_id) AS orders,
       CAST(sum(f.gmv) AS DECIMAL(18,2)) AS gmv, CAST(sum(f.freight) AS DECIMAL(18,2)) AS freight
FROM folded f LEFT JOIN dates d ON d.order_id = f.order_id LEFT JOIN cat c ON c.product_id = f.product_id
GROUP BY 1, 2"""

ORDER_DELIVERY_CHECK = r"""
WITH lines_o AS (SELECT *, row_number() OVER () AS _ord FROM order_lines),
tab AS (
    SELECT order_id, order_item_id, product_id, price, freight_value FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY _ord) AS rn
        FROM lines_o WHERE seller_id IN (SELECT seller_id FROM shop_sellers))
    WHERE rn = 1
),
m AS (SELECT *, try_cast(value AS JSON) AS j FROM broker_messages WHERE topic = 'order_events'),
ok AS (
    SELECT j->>'$.payload.order_id' AS order_id, TRY_CAST(j->>'$.payload.order_item_id' AS INTEGER) AS order_item_id,
           j->>'$.payload.product_id' AS product_id, CAST(j->>'$.payload.price' AS DECIMAL(12,2)) AS price,
           TRY_CAST(j->>'$.payload.freight_value' AS DECIMAL(12,2)) AS freight_value,
           "timestamp", "partition", "offset"
    FROM m
    WHERE json_type(j) = 'OBJECT' AND json_type(j->'$.payload') = 'OBJECT'
      AND j->>'$.event_id' IS NOT NULL AND j->>'$.payload.order_id' IS NOT NULL
      AND json_type(j->'$.payload.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
      AND TRY_CAST(regexp_replace(j->>'$.occurred_at', '(Z|[+-]00:?00)$', '') AS TIMESTAMP) IS NOT NULL
),
dl AS (
    SELECT order_id, order_item_id, product_id, price, freight_value, deliveries FROM (
        SELECT *, count(*) OVER (PARTITION BY order_id, order_item_id) AS deliveries,
               row_number() OVER (PARTITION BY order_id, order_item_id
                                  ORDER BY "timestamp", "partition", "offset") AS rn
        FROM ok)
    WHERE rn = 1
),
cat AS (
    SELECT p.product_id,
           min(coalesce(c.product_category_name_english, p.product_category_name, 'unknown')) AS category_name_en
    FROM shop_products p LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
    GROUP BY 1
),
j AS (
    SELECT coalesce(t.t_row, false) AS in_table,
           d.deliveries IS NOT NULL AS sent, d.deliveries,
           coalesce(t.product_id, d.product_id) AS product_id,
           t.price AS t_price, t.freight_value AS t_freight, d.price AS d_price, d.freight_value AS d_freight
    FROM (SELECT *, true AS t_row FROM tab) t
    FULL JOIN dl d ON d.order_id = t.order_id AND d.order_item_id = t.order_item_id
)
SELECT coalesce(c.category_name_en, 'unknown') AS category_name_en,
       count(*) FILTER (WHERE in_table) AS table_lines, count(*) FILTER (WHERE sent) AS delivered_lines,
       count(*) FILTER (WHERE in_table AND NOT sent) AS missing, count(*) FILTER (WHERE sent AND NOT in_table) AS extra,
       count(*) FILTER (WHERE deliveries > 1) AS redelivered,
       count(*) FILTER (WHERE in_table AND sent AND NOT (t_price IS NOT DISTINCT FROM d_price
                                                         AND t_freight IS NOT DISTINCT FROM d_freight)) AS value_mismatch
FROM j LEFT JOIN cat c ON c.product_id = j.product_id
GROUP BY 1"""

ALL = {
    "daily_kpi_recompute": DAILY_KPI_RECOMPUTE,
    "review_labels_batch": REVIEW_LABELS_BATCH,
    "review_dedupe_first": REVIEW_DEDUPE_FIRST,
    "review_dedupe_latest": REVIEW_DEDUPE_LATEST,
    "review_line_facts": REVIEW_LINE_FACTS,
    "kpi_quality_gate": KPI_QUALITY_GATE,
    "kpi_quality_rules": KPI_QUALITY_RULES,
    "daily_category_sales": DAILY_CATEGORY_SALES,
    "top_categories_by_gmv": TOP_CATEGORIES_BY_GMV,
    "top_categories_by_volume": TOP_CATEGORIES_BY_VOLUME,
    "category_rating": CATEGORY_RATING,
    "category_sales": CATEGORY_SALES,
    "recent_negative_categories": RECENT_NEGATIVE_CATEGORIES,
    "voc_breakdown": VOC_BREAKDOWN,
    "kpi_summary": KPI_SUMMARY,
    "gmv_change_drivers": GMV_CHANGE_DRIVERS,
    "negative_vs_gmv": NEGATIVE_VS_GMV,
    "category_trend": CATEGORY_TREND,
    "promotion_candidates": PROMOTION_CANDIDATES,
    "voc_review_text": VOC_REVIEW_TEXT,
    "first_commented_reviews": FIRST_COMMENTED_REVIEWS,
    "reviewed_orders": REVIEWED_ORDERS,
    "rising_negative_products": RISING_NEGATIVE_PRODUCTS,
    "declining_products": DECLINING_PRODUCTS,
    "repurchase_rate": REPURCHASE_RATE,
    "customer_churn": CUSTOMER_CHURN,
    "seller_node_keys": SELLER_NODE_KEYS,
    "order_primary_seller": ORDER_PRIMARY_SELLER,
    "purchase_time_repair": PURCHASE_TIME_REPAIR,
    "usage_report": USAGE_REPORT,
    "usage_by_endpoint": USAGE_BY_ENDPOINT,
    "usage_by_period": USAGE_BY_PERIOD,
    "latency_percentiles": LATENCY_PERCENTILES,
    "repeated_questions": REPEATED_QUESTIONS,
    "request_key_attribution": REQUEST_KEY_ATTRIBUTION,
    "question_intent": QUESTION_INTENT,
    "topic_retention": TOPIC_RETENTION,
    "topic_message_counts": TOPIC_MESSAGE_COUNTS,
    "stream_order_sales": STREAM_ORDER_SALES,
    "order_delivery_check": ORDER_DELIVERY_CHECK,
    "raw_snapshot_load": RAW_SNAPSHOT_LOAD,
    "review_analysis_merge": REVIEW_ANALYSIS_MERGE,
}

PAYMENT_MIX = """
WITH p AS (
    SELECT p.*, strftime(o.order_purchase_timestamp, '%Y-%m') AS month
    FROM order_payments p LEFT JOIN shop_orders o ON o.order_id = p.order_id
),
per AS (
    SELECT month, payment_type, count(DISTINCT order_id) AS orders, count(*) AS payments,
           CAST(sum(payment_value) AS DECIMAL(26,2)) AS value, avg(payment_installments) AS avg_installments
    FROM p GROUP BY 1, 2
)
SELECT *, value::DOUBLE / (sum(value) OVER (PARTITION BY month))::DOUBLE AS value_share FROM per"""

ALL["payment_mix"] = PAYMENT_MIX


def _uuid5_sql(name_expr: str, namespace_hex: str) -> str:
    """UUIDv5 text of a name, in DuckDB: SHA-1, version nibble 5, variant bits 10."""
    h = f"sha1(unhex('{namespace_hex}') || encode({name_expr}))"
    variant = f"substr('89ab', (('0x' || substr({h}, 17, 1))::INTEGER % 4) + 1, 1)"
    return (f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-5' || substr({h}, 14, 3) || '-' || "
            f"{variant} || substr({h}, 18, 3) || '-' || substr({h}, 21, 12)")


_EVENT_NS = "0b3e6a522f7a4c9b9b1e2a1d3c4f5e6a"
_VECTOR_NS = "7b3e6a522f7a4c9b9b1e2a1d3c4f5e6a"

STABLE_EVENT_IDS = f"""
WITH names AS (
    SELECT DISTINCT 'event' AS kind, 'order_item:' || order_id || ':' || CAST(order_item_id AS VARCHAR) AS name
    FROM order_lines
    UNION ALL SELECT 'event', 'review_created:' || review_id FROM (SELECT DISTINCT review_id FROM order_reviews)
    UNION ALL SELECT 'event', 'review_analyzed:' || review_id FROM (SELECT DISTINCT review_id FROM order_reviews)
    UNION ALL SELECT 'vector', review_id FROM (SELECT DISTINCT review_id FROM order_reviews)
)
SELECT kind, name,
       CASE WHEN kind = 'vector' THEN {_uuid5_sql('name', _VECTOR_NS)} ELSE {_uuid5_sql('name', _EVENT_NS)} END AS id
FROM names"""

REVIEW_DEAD_LETTERS = """
WITH m AS (
    SELECT "partition", "offset", key, value,
           CASE WHEN NOT coalesce(json_valid(value), false) OR json_type(value) <> 'OBJECT' THEN 'bad_json'
                WHEN coalesce(json_type(value, '$.payload'), '') <> 'OBJECT' THEN 'bad_payload'
                WHEN coalesce(json_type(value, '$.payload.review_id'), 'NULL') = 'NULL' THEN 'no_review_id'
                WHEN coalesce(json_type(value, '$.payload.review_score'), 'NULL') NOT IN ('NULL', 'UBIGINT', 'BIGINT')
                     THEN 'bad_score'
           END AS reason
    FROM broker_messages WHERE topic = 'review_created'
)
SELECT "partition", "offset", key, value, reason FROM m WHERE reason IS NOT NULL"""

_HALF = compose(*_KPI, select="SELECT * FROM daily_category_metrics").replace(
    "WITH ordered AS (\n    SELECT *, row_number() OVER () AS _ord FROM order_reviews\n)",
    "WITH ordered AS (\n    SELECT * FROM (SELECT *, row_number() OVER () AS _ord FROM order_reviews)\n"
    "    WHERE _ord <= (SELECT ceil(count(*) / 2) FROM order_reviews)\n)")

KPI_MERGE = f"""
WITH stored AS ({_HALF}),
fresh AS (SELECT * FROM ({DAILY_KPI_RECOMPUTE}) WHERE metric_date >= DATE '2023-01-01')
SELECT * FROM fresh
UNION ALL
SELECT s.* FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.metric_date = s.metric_date AND f.category_name_en = s.category_name_en)"""

ALL["stable_event_ids"] = STABLE_EVENT_IDS
ALL["review_dead_letters"] = REVIEW_DEAD_LETTERS
ALL["kpi_merge"] = KPI_MERGE

TOPIC_HEAD_SAMPLE = """
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY "partition", "offset") AS rank,
           coalesce(json_valid(value), false) AS ok
    FROM broker_messages
)
SELECT topic, CAST(rank AS INTEGER) AS rank, "partition", "offset", substr(key, 1, 18) AS key_head,
       CASE WHEN ok THEN json_extract_string(value, '$.event_type') END AS event_type,
       CASE WHEN ok THEN substr(json_extract_string(value, '$.occurred_at'), 1, 19) END AS occurred_head,
       CASE WHEN ok AND json_type(value, '$.payload') = 'OBJECT'
            THEN json_extract_string(value, '$.payload.seller_state') END AS seller_state,
       CASE WHEN ok AND json_type(value, '$.payload') = 'OBJECT'
            THEN json_extract_string(value, '$.payload.seller_city') END AS seller_city
FROM r WHERE rank <= 3"""

EVENT_AMPLIFY = """
WITH m AS (
    SELECT topic, "partition", "offset", key,
           json_extract_string(value, '$.event_id') AS event_id,
           json_extract_string(value, '$.payload.seller_id') AS seller_id,
           json_extract_string(value, '$.payload.order_id') AS order_id,
           json_extract_string(value, '$.payload.review_id') AS review_id
    FROM broker_messages
    WHERE coalesce(json_valid(value), false) AND json_type(value) = 'OBJECT'
      AND json_type(value, '$.payload') = 'OBJECT'
),
c AS (SELECT m.*, CAST(k.copy AS INTEGER) AS copy FROM m, (SELECT unnest(range(3)) AS copy) k)
SELECT topic, "partition", "offset", copy,
       CASE WHEN copy > 0 THEN key || '-r' || copy ELSE key END AS key,
       CASE WHEN copy > 0 THEN event_id || ':r' || copy ELSE event_id END AS event_id,
       CASE WHEN copy > 0 AND coalesce(seller_id, '') <> '' THEN 'syn' || copy || ':' || seller_id ELSE seller_id END AS seller_id,
       CASE WHEN copy > 0 AND coalesce(order_id, '') <> '' THEN 'syn' || copy || ':' || order_id ELSE order_id END AS order_id,
       CASE WHEN copy > 0 AND coalesce(review_id, '') <> '' THEN 'syn' || copy || ':' || review_id ELSE review_id END AS review_id
FROM c"""

GATEWAY_REQUEST_LOG = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM gateway_calls),
k AS (SELECT key_hash, id FROM access_keys WHERE is_active)
SELECT r.request_id,
       CASE WHEN r.presented_key IS NULL OR r.presented_key = '' THEN NULL ELSE k.id END AS api_key_id,
       r.endpoint, r.query_text, r.agent_type, r.session_id, r.cache_hit, r.latency_ms, r.created_at
FROM r LEFT JOIN k ON k.key_hash = sha256(r.presented_key)"""

INSERT_IF_ABSENT = f"""
WITH cand AS (
    SELECT sha256(presented_key) AS key_hash, min(created_at) AS created_at FROM gateway_calls
    WHERE presented_key IS NOT NULL AND presented_key <> '' GROUP BY presented_key
)
SELECT key_hash, id, name, team, is_active, created_at FROM access_keys
UNION ALL
SELECT key_hash, {_uuid5_sql("'access_key:' || key_hash", _EVENT_NS)} AS id, CAST(NULL AS VARCHAR) AS name,
       CAST(NULL AS VARCHAR) AS team, false AS is_active, created_at
FROM cand WHERE key_hash NOT IN (SELECT key_hash FROM access_keys WHERE key_hash IS NOT NULL)"""

ALL["topic_head_sample"] = TOPIC_HEAD_SAMPLE
ALL["event_amplify"] = EVENT_AMPLIFY
ALL["gateway_request_log"] = GATEWAY_REQUEST_LOG
ALL["insert_if_absent"] = INSERT_IF_ABSENT

_BANNED = ("insert|update|delete|drop|truncate|alter|create|grant|revoke|replace|merge|call|information_schema|"
           "performance_schema|mysql|sys|sleep|benchmark|load_file|outfile")
_ALLOWED = ("'shop_raw.category_translation', 'shop_raw.customers', 'shop_raw.sellers', 'shop_raw.products', "
            "'shop_raw.orders', 'shop_raw.order_items', 'shop_raw.payments', 'shop_raw.reviews', "
            "'shop_ops.review_analysis', 'shop_ops.daily_category_metrics'")

SQL_LOG_SCREEN = f"""
WITH r AS (SELECT DISTINCT request_id, generated_sql AS s FROM gateway_calls WHERE generated_sql IS NOT NULL),
t AS (
    SELECT request_id, s,
           list_transform(regexp_extract_all(s, '(?i)\\b(?:from|join)\\s+([A-Za-z0-9_.`"]+)', 1),
                          lambda x: lower(replace(replace(x, '`', ''), '"', ''))) AS names
    FROM r
)
SELECT request_id,
       CASE WHEN trim(regexp_replace(s, '\\s+', ' ', 'g')) = '' THEN 'empty'
            WHEN regexp_matches(s, '(?i)\\b({_BANNED})\\b') THEN 'banned'
            WHEN NOT regexp_matches(s, '(?i)^\\s*select\\b') THEN 'not_select'
            WHEN len(list_filter(names, lambda x: NOT list_contains([{_ALLOWED}], x))) > 0 THEN 'table'
            WHEN NOT regexp_matches(s, '(?i)\\blimit\\b') THEN 'no_limit'
            ELSE 'ok' END AS verdict
FROM t"""

ALL["sql_log_screen"] = SQL_LOG_SCREEN

DELIVERY_DELAY_BY_STATE = """
WITH o AS (
    SELECT c.customer_state, strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
           CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_estimated_delivery_date AS DATE) AS days_late
    FROM shop_orders o JOIN shop_customers c ON c.customer_id = o.customer_id
    WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
)
SELECT customer_state, month, count(*) AS delivered, CAST(sum(CASE WHEN days_late > 0 THEN 1 ELSE 0 END) AS BIGINT) AS late,
       sum(CASE WHEN days_late > 0 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS late_share,
       avg(CASE WHEN days_late > 0 THEN days_late END) AS avg_days_late
FROM o GROUP BY 1, 2"""

ALL["delivery_delay_by_state"] = DELIVERY_DELAY_BY_STATE

SELLER_SCORECARD = compose("first_reviews_labelled", select="""
, sales AS (
    SELECT seller_id, CAST(sum(price) AS DECIMAL(26,2)) AS gmv, count(DISTINCT order_id) AS orders, count(*) AS units
    FROM order_lines GROUP BY 1
),
pairs AS (
    SELECT p.seller_id, r.review_id, r.review_score, r.sentiment
    FROM (SELECT DISTINCT order_id, seller_id FROM order_lines) p JOIN labelled r ON r.order_id = p.order_id
),
revs AS (
    SELECT seller_id, count(*) AS reviews, avg(review_score) AS avg_review_score,
           CAST(sum(CASE WHEN sentiment = 'negative' THEN 1 ELSE 0 END) AS BIGINT) AS negative_reviews
    FROM pairs GROUP BY 1
)
SELECT s.seller_id, s.gmv, s.orders, s.units, coalesce(v.reviews, 0) AS reviews, v.avg_review_score,
       coalesce(v.negative_reviews, 0) AS negative_reviews
FROM sales s LEFT JOIN revs v ON v.seller_id IS NOT DISTINCT FROM s.seller_id""")

ALL["seller_scorecard"] = SELLER_SCORECARD

_EVENTS = fragment("event_log")

EVENT_LOG_BUILD = _EVENTS + f"""
SELECT {_uuid5_sql("event_type || ':' || natural_id", _EVENT_NS)} AS event_id, event_type, node_key, seller_id,
       natural_id, ts, ts + to_days(shift.shift_days) AS occurred_at, shift.shift_days
FROM ev, shift"""

_MANIFEST = """
, per AS (
    SELECT node_key, count(*) AS events, count(DISTINCT seller_id) AS sellers,
           CAST(sum(CASE WHEN kind = 'order' THEN 1 ELSE 0 END) AS BIGINT) AS order_items,
           CAST(sum(CASE WHEN kind = 'review' THEN 1 ELSE 0 END) AS BIGINT) AS reviews,
           min(ts) AS ts_start, max(ts) AS ts_end
    FROM ev GROUP BY 1
),
named AS (
    SELECT *, coalesce(nullif(trim(regexp_replace(lower(regexp_replace(replace(node_key, '|', '__'),
                                                                      '^\\s+|\\s+$', '', 'g')),
                                                    '[^a-z0-9]+', '_', 'g'), '_'), ''), 'na') AS _base
    FROM per
)"""

EVENT_NODE_MANIFEST = _EVENTS + _MANIFEST + """
SELECT node_key,
       CASE WHEN row_number() OVER (PARTITION BY _base ORDER BY node_key) = 1 THEN _base
            ELSE _base || '_' || CAST(row_number() OVER (PARTITION BY _base ORDER BY node_key) - 1 AS VARCHAR) END
         AS file_name,
       events, sellers, order_items, reviews, ts_start, ts_end
FROM named"""

EVENT_LOG_SUMMARY = _EVENTS + """
SELECT count(DISTINCT node_key) AS nodes, count(*) AS total_events,
       CAST(coalesce(sum(CASE WHEN kind = 'order' THEN 1 ELSE 0 END), 0) AS BIGINT) AS order_items,
       CAST(coalesce(sum(CASE WHEN kind = 'review' THEN 1 ELSE 0 END), 0) AS BIGINT) AS reviews,
       (SELECT shift_days FROM shift) AS shift_days, DATE '2026-05-31' AS as_of, 'state_city' AS granularity
FROM ev"""

ALL["event_log_build"] = EVENT_LOG_BUILD
ALL["event_node_manifest"] = EVENT_NODE_MANIFEST
ALL["event_log_summary"] = EVENT_LOG_SUMMARY

CSV_EXPORT = """
SELECT nullif(review_id, '') AS review_id, nullif(order_id, '') AS order_id, review_score,
       nullif(review_comment_title, '') AS review_comment_title,
       nullif(review_comment_message, '') AS review_comment_message,
       review_creation_date, review_answer_timestamp
FROM order_reviews"""

REFERENTIAL_SAMPLE = compose("first_reviews_labelled", select="""
, chosen AS (
    SELECT order_id FROM (SELECT DISTINCT order_id FROM order_lines WHERE order_id IN (SELECT order_id FROM first_rows))
    ORDER BY order_id LIMIT 5000
),
o AS (SELECT * FROM shop_orders WHERE order_id IN (SELECT order_id FROM chosen)),
l AS (SELECT * FROM order_lines WHERE order_id IN (SELECT order_id FROM chosen))
SELECT 'category_names' AS table_name, count(*) AS row_count FROM category_names
UNION ALL SELECT 'shop_customers', count(*) FROM shop_customers WHERE customer_id IN (SELECT customer_id FROM o)
UNION ALL SELECT 'shop_sellers', count(*) FROM shop_sellers WHERE seller_id IN (SELECT seller_id FROM l)
UNION ALL SELECT 'shop_products', count(*) FROM shop_products WHERE product_id IN (SELECT product_id FROM l)
UNION ALL SELECT 'shop_orders', count(*) FROM o
UNION ALL SELECT 'order_lines', count(*) FROM l
UNION ALL SELECT 'order_payments', count(*) FROM order_payments WHERE order_id IN (SELECT order_id FROM chosen)
UNION ALL SELECT 'order_reviews', count(*) FROM first_rows WHERE order_id IN (SELECT order_id FROM chosen)""")

ALL["csv_export"] = CSV_EXPORT
ALL["referential_sample"] = REFERENTIAL_SAMPLE

BUNDLE_CANDIDATES = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1),
pairs AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_both
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
    GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT product_a, product_b, orders_both, na.orders AS orders_a, nb.orders AS orders_b,
       orders_both::DOUBLE * (SELECT count(DISTINCT order_id) FROM order_lines) / (na.orders::DOUBLE * nb.orders) AS lift
FROM pairs JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
WHERE lift > 1"""

MODEL_COST_REPORT = """
WITH calls AS (SELECT DISTINCT * FROM model_calls),
requests AS (SELECT DISTINCT request_id, presented_key FROM gateway_calls),
teams AS (
    SELECT request_id, arg_min(team, id) AS team
    FROM requests JOIN access_keys ON is_active AND key_hash = sha256(presented_key) AND presented_key <> ''
    GROUP BY 1
),
priced AS (
    SELECT c.*, (
        SELECT first((coalesce(c.prompt_tokens, 0) * p.prompt_usd_per_million
                      + coalesce(c.completion_tokens, 0) * p.completion_usd_per_million) ORDER BY p.valid_from DESC)
        FROM model_prices p WHERE p.model = c.model AND p.valid_from <= c.created_at) AS micro
    FROM calls c
)
SELECT CAST(created_at AS DATE) AS usage_date, team, model, count(*) AS calls,
       count(*) FILTER (micro IS NULL) AS unpriced_calls,
       CAST(sum(coalesce(prompt_tokens, 0)) AS BIGINT) AS prompt_tokens,
       CAST(sum(coalesce(completion_tokens, 0)) AS BIGINT) AS completion_tokens,
       CAST(coalesce(sum(CAST(floor(micro + 0.5) AS DECIMAL(28,0))), 0) * 0.000001 AS DECIMAL(28,6)) AS cost_usd
FROM priced LEFT JOIN teams USING (request_id) GROUP BY 1, 2, 3"""

_AUDITED = [("order_lines", "order_id", "shop_orders", "order_id"), ("order_payments", "order_id", "shop_orders", "order_id"),
            ("order_reviews", "order_id", "shop_orders", "order_id"), ("order_lines", "product_id", "shop_products", "product_id"),
            ("order_lines", "seller_id", "shop_sellers", "seller_id"), ("shop_orders", "customer_id", "shop_customers", "customer_id")]

_AUDIT_RULE = """
SELECT '{table}.{column}' AS rule, count({column}) AS checked, count(*) - count({column}) AS nulls,
       count(*) FILTER ({bad}) AS violations, count(DISTINCT {column}) FILTER ({bad}) AS bad_values FROM {table}"""

RAW_REFERENCE_AUDIT = "UNION ALL".join(
    [_AUDIT_RULE.format(table=t, column=c, bad=f"{c} NOT IN (SELECT {k} FROM {parent} WHERE {k} IS NOT NULL)") + "\n"
     for t, c, parent, k in _AUDITED]
    + [_AUDIT_RULE.format(table="order_reviews", column="review_score", bad="review_score NOT BETWEEN 1 AND 5")])

ALL["bundle_candidates"] = BUNDLE_CANDIDATES
ALL["model_cost_report"] = MODEL_COST_REPORT
ALL["raw_reference_audit"] = RAW_REFERENCE_AUDIT
