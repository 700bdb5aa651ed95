-- Distinct elite members per year; a year split as 20,20 reads as 2020.
WITH items AS (
  SELECT trim(user_id, ' ') AS user_id, unnest(string_split(regexp_replace(regexp_replace(regexp_replace(',' || regexp_replace(elite, '\s+', '', 'g') || ',', ',20,20,', ',2020,', 'g'), ',20,20,', ',2020,', 'g'), ',20,20,', ',2020,', 'g'), ',')) AS item
  FROM members
), years AS (
  SELECT DISTINCT user_id, CAST(item AS INTEGER) AS year FROM items
  WHERE regexp_full_match(item, '\d{4}') AND CAST(item AS INTEGER) BETWEEN 2004 AND 2030
)
SELECT year, count(*) AS elite_members FROM years GROUP BY 1
