-- Labelled first reviews joined to every line of their order and the line's category.
, review_line_facts AS (
    SELECT r.review_id, r.order_id, l.order_item_id, l.product_id, l.seller_id, l.price,
           coalesce(c.product_category_name_english, p.product_category_name, 'unknown') AS category_name_en,
           r.review_date, r.review_score, r.sentiment, r.voc_category
    FROM labelled r
    JOIN order_lines l ON l.order_id = r.order_id
    JOIN shop_products p ON p.product_id = l.product_id
    LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
)
