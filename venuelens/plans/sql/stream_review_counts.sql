-- Reviews and distinct review ids per trimmed business id.
SELECT trim(business_id, ' ') AS business_id, count(*) AS reviews,
       count(DISTINCT trim(review_id, ' ')) AS distinct_reviews
FROM reviews WHERE business_id IS NOT NULL GROUP BY 1
