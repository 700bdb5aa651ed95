-- BM25 score of every review that holds a word of a category's name; the best ten of each.
WITH current AS (
  SELECT trim(review_id, ' ') AS review_id, text FROM reviews WHERE review_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trim(review_id, ' ')
                             ORDER BY useful DESC, funny DESC, cool DESC, text DESC NULLS LAST) = 1
), token AS (
  SELECT review_id, w FROM (
    SELECT review_id, regexp_replace(trim(unnest(string_split(lower(text), ' ')), ' '),
                                     '^[.,!?:;)("'']+|[.,!?:;)("'']+$', '', 'g') AS w FROM current
  ) WHERE w <> ''
), size AS (
  SELECT review_id, count(*) AS l FROM token GROUP BY review_id
), whole AS (
  SELECT count(*) AS n_reviews, avg(l) AS mean_l FROM size
), category AS (
  SELECT DISTINCT trim(unnest(string_split(categories, ',')), ' ') AS category
  FROM businesses WHERE business_id IS NOT NULL AND categories IS NOT NULL
), asked AS (
  SELECT DISTINCT category, w FROM (
    SELECT category, regexp_replace(trim(unnest(string_split(lower(category), ' ')), ' '),
                                    '^[.,!?:;)("'']+|[.,!?:;)("'']+$', '', 'g') AS w FROM category WHERE category <> ''
  ) WHERE w <> ''
), used AS (
  SELECT review_id, w, count(*) AS f FROM token WHERE w IN (SELECT w FROM asked) GROUP BY ALL
), held AS (
  SELECT w, count(*) AS n FROM used GROUP BY w
), scored AS (
  SELECT category, review_id,
         round(sum(ln(1 + (n_reviews - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / mean_l))), 6) AS score
  FROM asked JOIN used USING (w) JOIN held USING (w) JOIN size USING (review_id), whole
  GROUP BY category, review_id
)
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY score DESC, review_id) AS INTEGER) AS rank,
       review_id, score
FROM scored QUALIFY rank <= 10
