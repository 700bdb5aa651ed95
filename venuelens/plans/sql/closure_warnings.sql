-- For each open business, the words of its reviews most typical of closed businesses.
WITH texts AS (
  SELECT DISTINCT trim(review_id, ' ') AS review_id, trim(business_id, ' ') AS business_id, text
  FROM reviews WHERE review_id IS NOT NULL AND business_id IS NOT NULL AND text IS NOT NULL
), listed AS (
  SELECT trim(business_id, ' ') AS business_id, is_open
  FROM businesses WHERE trim(business_id, ' ') <> '0'
  QUALIFY row_number() OVER (PARTITION BY trim(business_id, ' ')
                             ORDER BY review_count DESC, stars DESC, is_open) = 1
), words AS (
  SELECT t.business_id, l.is_open,
         regexp_replace(trim(unnest(string_split(lower(t.text), ' ')), ' '),
                        '^[.,!?:;)("'']+|[.,!?:;)("'']+$', '', 'g') AS word
  FROM texts t JOIN listed l USING (business_id) WHERE l.is_open IN (0, 1)
), counts AS (
  SELECT business_id, is_open, word, count(*) AS word_count FROM words WHERE word <> '' GROUP BY ALL
), sides AS (
  SELECT word, coalesce(sum(word_count) FILTER (WHERE is_open = 0), 0) AS c,
         coalesce(sum(word_count) FILTER (WHERE is_open = 1), 0) AS o
  FROM counts GROUP BY word
), odds AS (
  SELECT word, c + o AS n,
         ln((c + 1) / (sum(c) OVER () + count(*) OVER ()))
         - ln((o + 1) / (sum(o) OVER () + count(*) OVER ())) AS log_odds
  FROM sides
), scored AS (
  SELECT business_id, word, CAST(word_count AS BIGINT) AS word_count, log_odds,
         round(word_count * log_odds, 6) AS score
  FROM counts JOIN odds USING (word) WHERE is_open = 1 AND n >= 5 AND log_odds > 0
)
SELECT business_id,
       CAST(row_number() OVER (PARTITION BY business_id ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, word_count, log_odds, score
FROM scored QUALIFY rank <= 10
