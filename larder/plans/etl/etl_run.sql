-- Row and finding counts of the whole cleaning job.
-- uses: findings_by_stage
SELECT table_name,
       max(rows_checked) AS rows_read,
       max(rows_checked) - min(rows_checked) AS duplicates_removed,
       min(rows_checked) AS rows_written,
       count(*) FILTER (stage = 'cleaned' AND violations > 0 AND "check" <> 'NULL_CHECK')
           AS checks_failed,
       count(*) FILTER (stage = 'cleaned' AND violations > 0 AND "check" = 'NULL_CHECK')
           AS checks_warned
FROM findings_by_stage
GROUP BY table_name
