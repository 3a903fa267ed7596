-- Brand revenue per quarter, DSP, channel, line and connection, trimmed to each group's 90% head.
WITH resp AS (
  SELECT r.date,
         CASE WHEN c.override_mode = 'always' THEN c.dsp_override
              WHEN c.override_mode = 'if_unmapped' AND l.dsp_group_name IS NULL THEN c.dsp_override
              ELSE COALESCE(l.dsp_group_name, l.dsp_name) END AS dsp_group_name,
         r.channel_id,
         (SELECT p.business_line FROM product_rules p WHERE starts_with(r.product_type, p.product_prefix)
           ORDER BY length(p.product_prefix) DESC LIMIT 1) AS business_line,
         c.connection_type,
         split_part(r.adomain, '.', 1) AS brand,
         r.net_imp_paid * 0.001 AS revenue
  FROM bid_responses r
  LEFT JOIN bidder_lookup l ON r.bidder_id = l.bidder_id AND r.channel_id = l.channel_name
  LEFT JOIN channel_rules c ON r.channel_id = c.channel_id
  WHERE r.date >= DATE '2025-06-01' AND r.date < DATE '2026-10-01' AND NOT COALESCE(c.is_partner, false)
), branches AS (
  SELECT CAST(date_trunc('quarter', date) AS DATE) AS quarter, dsp_group_name, channel_id, business_line,
         connection_type, split_part(adomain, '.', 1) AS brand, SUM(revenue) AS rev
  FROM partner_ledger WHERE date >= DATE '2025-06-01' AND date < DATE '2026-10-01'
  GROUP BY 1, 2, 3, 4, 5, 6 HAVING SUM(revenue) > 1
  UNION ALL
  SELECT CAST(date_trunc('quarter', date) AS DATE), dsp_group_name, channel_id, business_line,
         connection_type, brand, SUM(revenue)
  FROM resp GROUP BY 1, 2, 3, 4, 5, 6 HAVING SUM(revenue) > 1
), merged AS (
  SELECT quarter, dsp_group_name, channel_id, business_line, connection_type, brand, SUM(rev) AS rev
  FROM branches
  WHERE connection_type IS DISTINCT FROM 'Reseller' AND COALESCE(NOT contains(business_line, 'Direct'), true)
  GROUP BY 1, 2, 3, 4, 5, 6
), ranked AS (
  SELECT *,
         SUM(rev) OVER (PARTITION BY quarter, dsp_group_name, channel_id, business_line, connection_type) AS total,
         COALESCE(SUM(rev) OVER (PARTITION BY quarter, dsp_group_name, channel_id, business_line, connection_type
                                 ORDER BY rev DESC, brand ASC NULLS LAST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM merged
)
SELECT quarter, dsp_group_name, channel_id, business_line, connection_type, brand AS adomain,
       CAST(ROUND(rev, 2) AS DOUBLE) AS rev_gross
FROM ranked
WHERE before < 0.9 * total
