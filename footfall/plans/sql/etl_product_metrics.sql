WITH facts AS ({{sources/stored_events}})
{{plans/product_table}}
