-- Weekly revenue per publisher country for direct and bridge connections.
SELECT CAST(date_trunc('week', date) AS DATE) AS period, publisher_country,
       CAST(ROUND(SUM(revenue_gross), 2) AS DOUBLE) AS revenue
FROM demand_daily
WHERE date >= DATE '2025-01-01' AND date <= DATE '2026-08-07' AND connection_type IN ('Direct', 'Bridge')
GROUP BY 1, 2
