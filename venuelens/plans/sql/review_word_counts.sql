-- Space-token counts per business with cleaned business attributes attached.
WITH tokens AS (
  SELECT trim(business_id, ' ') AS business_id, trim(unnest(string_split(text, ' ')), ' ') AS words
  FROM reviews WHERE text IS NOT NULL
), counts AS (
  SELECT business_id, words, count(*) AS word_count FROM tokens GROUP BY 1, 2
), business AS (
  SELECT coalesce(trim(business_id, ' '), '0') AS business_id,
         coalesce(trim(name, ' '), '0') AS name, is_open, stars,
         coalesce(trim(postal_code, ' '), '0') AS postal_code,
         coalesce(categories, '0') AS categories,
         coalesce(regexp_replace(attributes.WiFi, 'u?''', '', 'g'), '0') AS WiFi
  FROM businesses
)
SELECT c.business_id, c.words, c.word_count, b.name, b.is_open, b.stars, b.postal_code,
       b.categories, b.WiFi
FROM counts c JOIN business b ON c.business_id = b.business_id
