-- Whether an event passes each standard rule; null where the rule skips it.
MAP {
    'device_type_in_set': device_type IN ('mobile', 'desktop', 'tablet'),
    'event_id_not_null': event_id IS NOT NULL,
    'event_type_in_set':
        event_type IN ('page_view', 'search', 'add_to_cart', 'purchase', 'ad_click'),
    'price_in_range': if(isnan(price), NULL, price) BETWEEN 0 AND 10000,
    'revenue_in_range': if(isnan(revenue), NULL, revenue) >= 0,
    'timestamp_in_range': timestamp >= TIMESTAMP '2024-01-01',
    'timestamp_not_null': timestamp IS NOT NULL,
    'user_id_not_null': user_id IS NOT NULL
}
