WITH facts AS ({{sources/stored_events}})
{{reports/daily_figures}}
