-- Each good stream record once, with the folder of the hour that its sender wrote.
SELECT DISTINCT ON (sequence_number) *,
       regexp_replace(written_time, '(\d+)-(\d+)-(\d+)T(\d+).*', 'year=\1/month=\2/day=\3/hour=\4')
           AS folder
FROM ({{sources/record_events}})
WHERE timestamp IS NOT NULL
