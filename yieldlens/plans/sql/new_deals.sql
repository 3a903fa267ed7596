-- Deals first seen on or after the campaign start, with the attributes of their latest row.
WITH hist AS (
  SELECT deal_name, MIN(date) AS activation_date, MAX(date) AS last_seen, COUNT(DISTINCT date) AS active_days,
         SUM(revenue) AS rev,
         COALESCE(string_agg(DISTINCT deal_id, ', ' ORDER BY deal_id), '') AS deal_ids
  FROM partner_ledger GROUP BY deal_name
), latest AS (
  SELECT deal_name, business_line, dsp_group_name, account,
         ROW_NUMBER() OVER (PARTITION BY deal_name
                            ORDER BY date DESC, business_line DESC NULLS LAST,
                                     dsp_group_name DESC NULLS LAST, account DESC NULLS LAST) AS rn
  FROM partner_ledger
)
SELECT h.deal_name, h.activation_date, l.dsp_group_name, l.account, l.business_line, h.deal_ids,
       CAST(ROUND(h.rev, 2) AS DOUBLE) AS revenue_since_activation,
       CAST(h.active_days AS BIGINT) AS active_days, h.last_seen
FROM hist h JOIN latest l ON h.deal_name IS NOT DISTINCT FROM l.deal_name AND l.rn = 1
WHERE h.activation_date >= DATE '2026-07-01'
  AND l.business_line IS NOT NULL AND l.business_line NOT IN ('House PMP', 'Open Market - Exchange')
