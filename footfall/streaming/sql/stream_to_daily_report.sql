WITH facts AS ({{streaming/landed_events}})
{{reports/daily_figures}}
