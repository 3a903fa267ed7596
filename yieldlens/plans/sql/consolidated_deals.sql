-- Deal revenue, impressions, bids and day-matched QTD sums per quarter, ledger plus own PMP responses.
WITH ledger AS (
  SELECT date, dsp_group_name AS advertiser, business_line, channel_id, account, deal_name AS ad_name,
         deal_id, product_category, revenue, total_impressions, total_response_bids
  FROM partner_ledger
  WHERE date >= DATE '2025-01-01' AND date < DATE '2026-10-01' AND business_line <> 'Open Market - Exchange'
), resp AS (
  SELECT r.date,
         CASE WHEN c.override_mode = 'always' THEN c.dsp_override
              WHEN c.override_mode = 'if_unmapped' AND l.dsp_group_name IS NULL THEN c.dsp_override
              ELSE COALESCE(l.dsp_group_name, l.dsp_name) END AS advertiser,
         'PMP Web - Own' AS business_line, r.channel_id, CAST(NULL AS VARCHAR) AS account,
         r.deal_name AS ad_name, r.deal_id, r.product_category, r.net_imp_paid * 0.001 AS revenue,
         r.total_impressions, r.total_response_bids
  FROM bid_responses r
  LEFT JOIN bidder_lookup l ON r.bidder_id = l.bidder_id AND r.channel_id = l.channel_name
  LEFT JOIN channel_rules c ON r.channel_id = c.channel_id
  WHERE r.date >= DATE '2025-01-01' AND r.date < DATE '2026-10-01'
    AND starts_with(r.product_type, 'P')
    AND r.source_type NOT IN ('partner-feed', 'partner-sync')
    AND NOT COALESCE(c.is_partner, false)
), branches AS (
  SELECT CAST(date_trunc('quarter', date) AS DATE) AS quarter, advertiser, business_line, channel_id, account,
         ad_name, deal_id, product_category,
         SUM(revenue) AS rev, SUM(total_impressions) AS imps, SUM(total_response_bids) AS bids,
         SUM(CASE WHEN date >= DATE '2026-07-01' AND date < DATE '2026-08-07' THEN revenue END) AS q_cur,
         SUM(CASE WHEN date >= DATE '2026-04-01' AND date < DATE '2026-05-08' THEN revenue END) AS q_prev,
         SUM(CASE WHEN date >= DATE '2025-07-01' AND date < DATE '2025-08-07' THEN revenue END) AS q_year
  FROM ledger GROUP BY 1, 2, 3, 4, 5, 6, 7, 8 HAVING SUM(total_response_bids) > 0
  UNION ALL
  SELECT CAST(date_trunc('quarter', date) AS DATE), advertiser, business_line, channel_id, account,
         ad_name, deal_id, product_category,
         SUM(revenue), SUM(total_impressions), SUM(total_response_bids),
         SUM(CASE WHEN date >= DATE '2026-07-01' AND date < DATE '2026-08-07' THEN revenue END),
         SUM(CASE WHEN date >= DATE '2026-04-01' AND date < DATE '2026-05-08' THEN revenue END),
         SUM(CASE WHEN date >= DATE '2025-07-01' AND date < DATE '2025-08-07' THEN revenue END)
  FROM resp GROUP BY 1, 2, 3, 4, 5, 6, 7, 8 HAVING SUM(total_response_bids) > 0
)
SELECT quarter, advertiser, business_line, channel_id, account, ad_name, deal_id,
       CAST(ROUND(SUM(rev), 2) AS DOUBLE) AS rev_gross,
       CAST(COALESCE(SUM(imps), 0) AS BIGINT) AS impressions,
       CAST(COALESCE(SUM(bids), 0) AS BIGINT) AS outgoing_bids,
       CAST(ROUND(SUM(q_cur), 2) AS DOUBLE) AS rev_qtd_current,
       CAST(ROUND(SUM(q_prev), 2) AS DOUBLE) AS rev_qtd_prev_qtd,
       CAST(ROUND(SUM(q_year), 2) AS DOUBLE) AS rev_qtd_prev_year
FROM branches
GROUP BY 1, 2, 3, 4, 5, 6, 7
