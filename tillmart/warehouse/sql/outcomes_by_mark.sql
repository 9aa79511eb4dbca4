WITH load_settings AS (SELECT true AS by_mark)
FROM (${load_outcomes})
