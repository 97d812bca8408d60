-- Per-category totals over the daily KPI rows, with the units-weighted rating.
, category_totals AS (
    SELECT category_name_en, sum(gmv) AS gmv, sum(units_sold) AS units_sold, sum(order_count) AS order_count,
           sum(CASE WHEN avg_review_score IS NOT NULL THEN avg_review_score * units_sold END)::DOUBLE
             / sum(CASE WHEN avg_review_score IS NOT NULL THEN units_sold END)::DOUBLE AS rating
    FROM daily_category_metrics GROUP BY 1
)
