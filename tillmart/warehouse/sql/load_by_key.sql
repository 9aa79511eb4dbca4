WITH load_settings AS (SELECT false AS by_mark)
SELECT * EXCLUDE (outcome) FROM (${load_outcomes}) WHERE outcome = 'inserted'
