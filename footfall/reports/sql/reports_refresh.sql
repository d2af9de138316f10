SELECT report, DATE '2024-03-03' AS as_of, published_rows
FROM (VALUES ('daily', (SELECT count(*) FROM ({{reports/report_daily}}))),
             ('top_products', (SELECT count(*) FROM ({{reports/report_top_products}}))),
             ('segments', (SELECT count(*) FROM ({{reports/report_segments}}))),
             ('campaigns', (SELECT count(*) FROM ({{reports/report_campaigns}}))),
             ('devices', (SELECT count(*) FROM ({{reports/report_devices}}))),
             ('hourly', (SELECT count(*) FROM ({{reports/report_hourly}}))),
             ('funnel', (SELECT count(*) FROM ({{reports/report_funnel}})))
     ) AS published(report, published_rows)
