SELECT unnest(['Page View', 'Search', 'Add to Cart', 'Purchase']) AS funnel_step,
       CAST(unnest(reached) AS BIGINT) AS sessions_count,
       round(10000 * unnest(reached) / sessions) / 100 AS percentage
FROM (SELECT [sum(has_page_view), sum(has_search), sum(has_add_to_cart), sum(has_purchase)]
                 AS reached,
             count(*) AS sessions
      FROM ({{reports/session_funnel_flags}}))
