-- Review feed projected with ids and date trimmed of spaces.
SELECT trim(business_id, ' ') AS business_id, cool, trim(date, ' ') AS date, funny,
       trim(review_id, ' ') AS review_id, stars, text, useful, trim(user_id, ' ') AS user_id
FROM reviews
