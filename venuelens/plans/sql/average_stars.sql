-- Mean review rating per trimmed business id, rounded half up to whole stars.
SELECT trim(business_id, ' ') AS business_id, round(avg(stars)) AS avg_stars
FROM reviews
GROUP BY 1
