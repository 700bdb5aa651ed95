-- One row per trimmed item of each packed check-in list.
SELECT trim(business_id, ' ') AS business_id, trim(unnest(string_split(date, ',')), ' ') AS date
FROM checkins
