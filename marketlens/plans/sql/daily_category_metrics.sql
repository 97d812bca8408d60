-- Daily KPIs per (review date, category): what the KPI recompute returns.
, facts AS (
    SELECT r.review_id, r.order_id, r.review_date, r.review_score, r.sentiment, r.voc_category,
           l.price, coalesce(c.product_category_name_english, p.product_category_name, 'unknown') AS category_name_en
    FROM labelled r
    JOIN order_lines l ON l.order_id = r.order_id
    JOIN shop_products p ON p.product_id = l.product_id
    LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
    WHERE r.review_date IS NOT NULL
),
agg AS (
    SELECT review_date AS metric_date, category_name_en,
           CAST(sum(price) AS DECIMAL(16,2)) AS gmv,
           count(DISTINCT order_id) AS order_count,
           count(*) AS units_sold,
           sum(review_score) AS s, count(review_score) AS n,
           count(DISTINCT CASE WHEN sentiment = 'negative' THEN review_id END) AS negative_review_count,
           count(DISTINCT CASE WHEN voc_category = 'quality' THEN review_id END) AS voc_quality_count,
           count(DISTINCT CASE WHEN voc_category = 'delivery' THEN review_id END) AS voc_delivery_count
    FROM facts GROUP BY 1, 2
),
daily_category_metrics AS (
    SELECT metric_date, category_name_en, gmv, order_count, units_sold,
           CASE WHEN n > 0 THEN CAST(CAST((2000 * s + n) // (2 * n) AS DECIMAL(20,0)) / 1000 AS DECIMAL(4,3)) END AS avg_review_score,
           negative_review_count, voc_quality_count, voc_delivery_count
    FROM agg
)
