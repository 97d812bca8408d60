-- De-duplicated (first row per review_id in file order) and labelled reviews.
-- Shared prefix of the KPI statements; file order is the scan order of the view.
WITH ordered AS (
    SELECT *, row_number() OVER () AS _ord FROM order_reviews
),
first_rows AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY _ord) AS _rn FROM ordered
    ) WHERE _rn = 1
),
labelled AS (
    SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
           review_creation_date, CAST(review_creation_date AS DATE) AS review_date,
           CASE WHEN review_score IS NULL THEN 'neutral' WHEN review_score >= 4 THEN 'positive'
                WHEN review_score = 3 THEN 'neutral' ELSE 'negative' END AS sentiment,
           CAST(CASE WHEN review_score IS NULL THEN 0.4 WHEN review_score >= 4 THEN 0.9
                WHEN review_score = 3 THEN 0.6 ELSE 0.9 END AS DECIMAL(4,3)) AS confidence,
           CASE
             WHEN regexp_matches(t, 'entrega|atras|chegou|prazo|correio|demor|nao chegou|não chegou|envio') THEN 'delivery'
             WHEN regexp_matches(t, 'qualidade|quebrad|defeit|danificad|estragad|péssim|pessim|veio errad|ruim') THEN 'quality'
             WHEN regexp_matches(t, 'preço|preco|caro|barato|valor|custo') THEN 'price'
             WHEN regexp_matches(t, 'atendimento|vendedor|suporte|resposta|contato|reclamaç') THEN 'service'
             ELSE 'other' END AS voc_category
    FROM (SELECT *, lower(coalesce(review_comment_title, '') || ' ' || coalesce(review_comment_message, '')) AS t
          FROM first_rows)
)
