-- Monthly revenue per DSP and business line.
SELECT CAST(date_trunc('month', date) AS DATE) AS month, dsp_group_name, business_line,
       CAST(ROUND(SUM(revenue_gross), 2) AS DOUBLE) AS revenue
FROM demand_daily
WHERE date >= DATE '2025-01-01' AND date <= DATE '2026-08-07' AND dsp_group_name IS NOT NULL
GROUP BY 1, 2, 3
