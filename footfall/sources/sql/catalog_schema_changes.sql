WITH seen AS (
    SELECT DISTINCT CAST(modified_at AS DATE) AS seen_on, field_path, kind
    FROM ({{sources/lake_members}})
), states AS (
    SELECT crawl_date, field_path, bool_or(seen_on = crawl_date) AS present,
           CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
                WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
                ELSE 'string' END AS field_type
    FROM (SELECT DISTINCT seen_on AS crawl_date FROM seen)
    JOIN seen ON seen_on <= crawl_date
    WHERE field_path IS NOT NULL
    GROUP BY crawl_date, field_path
)
SELECT crawl_date, field_path,
       CASE WHEN lag(present) OVER crawls IS NULL THEN 'added'
            WHEN lag(field_type) OVER crawls <> field_type THEN 'retyped'
            WHEN lag(present) OVER crawls AND NOT present THEN 'missing'
            WHEN present AND NOT lag(present) OVER crawls THEN 'returned' END AS change,
       field_type
FROM states
WINDOW crawls AS (PARTITION BY field_path ORDER BY crawl_date)
QUALIFY change IS NOT NULL
