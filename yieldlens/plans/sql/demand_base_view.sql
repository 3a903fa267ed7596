-- The nine-column projection of the demand fact, every row kept.
SELECT date, connection_type, business_line, publisher_country, product_category, dsp_group_name,
       account, channel_id, revenue_gross
FROM demand_daily
