WITH facts AS (SELECT * FROM ({{sources/lake_events}}) WHERE doc IS NOT NULL)
{{plans/product_table}}
