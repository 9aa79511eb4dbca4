SELECT table_name,
       count(*) FILTER (outcome = 'unfit') AS unfit,
       count(*) FILTER (outcome = 'present') AS present,
       count(*) FILTER (outcome = 'behind_mark') AS behind_mark,
       count(*) FILTER (outcome = 'orphan') AS orphan,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       row_count + inserted AS rows_after
FROM (${row_counts})
LEFT JOIN (${outcomes_by_mark}) USING (table_name)
GROUP BY table_name, row_count
