-- Partner open-auction revenue per quarter, DSP and deal name with day-matched QTD sums.
SELECT CAST(date_trunc('quarter', date) AS DATE) AS quarter, dsp_group_name AS advertiser, deal_name AS ad_name,
       CAST(ROUND(SUM(revenue), 2) AS DOUBLE) AS rev_gross,
       CAST(ROUND(SUM(CASE WHEN date >= DATE '2026-07-01' AND date < DATE '2026-08-07' THEN revenue END), 2) AS DOUBLE) AS rev_qtd_current,
       CAST(ROUND(SUM(CASE WHEN date >= DATE '2026-04-01' AND date < DATE '2026-05-08' THEN revenue END), 2) AS DOUBLE) AS rev_qtd_prev_qtd,
       CAST(ROUND(SUM(CASE WHEN date >= DATE '2025-07-01' AND date < DATE '2025-08-07' THEN revenue END), 2) AS DOUBLE) AS rev_qtd_prev_year
FROM partner_ledger
WHERE business_line = 'Open Market - Exchange' AND date >= DATE '2025-01-01'
GROUP BY 1, 2, 3
HAVING SUM(revenue) > 0
