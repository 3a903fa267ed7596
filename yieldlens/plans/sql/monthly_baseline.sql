-- Monthly ledger revenue and cleaned deal-id lists over the campaign baseline.
WITH rows AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, business_line,
         CASE WHEN dsp_group_name IS NULL OR dsp_group_name = '' THEN '—' ELSE dsp_group_name END AS dsp_group_name,
         CASE WHEN account IS NULL OR account IN ('', 'nan') THEN '—' ELSE account END AS account,
         deal_name,
         CASE WHEN deal_id IS NOT NULL AND deal_id NOT IN ('', 'nan') THEN regexp_replace(deal_id, '\.0$', '') END AS clean_id,
         revenue
  FROM partner_ledger
  WHERE date >= DATE '2025-01-01' AND date <= DATE '2026-06-30' AND business_line <> 'House PMP'
)
SELECT month, business_line, dsp_group_name, account, deal_name,
       string_agg(DISTINCT clean_id, ', ' ORDER BY clean_id) AS deal_ids,
       CAST(ROUND(SUM(revenue), 2) AS DOUBLE) AS revenue
FROM rows
GROUP BY 1, 2, 3, 4, 5
