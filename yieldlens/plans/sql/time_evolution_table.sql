-- Quarterly revenue of one DSP per product category and business line.
SELECT CAST(date_trunc('quarter', date) AS DATE) AS period, product_category, business_line,
       CAST(ROUND(SUM(revenue_gross), 2) AS DOUBLE) AS revenue
FROM demand_daily
WHERE date >= DATE '2025-01-01' AND date <= DATE '2026-08-07' AND dsp_group_name = 'Avrelo'
GROUP BY 1, 2, 3
