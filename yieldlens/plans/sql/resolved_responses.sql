-- Each bid response with its resolved DSP, own line, connection type, brand and USD revenue.
SELECT r.date, r.bidder_id, r.channel_id, r.source_type, r.product_type, r.product_category,
       r.deal_id, r.deal_name, r.adomain,
       split_part(r.adomain, '.', 1) AS brand,
       CASE WHEN c.override_mode = 'always' THEN c.dsp_override
            WHEN c.override_mode = 'if_unmapped' AND l.dsp_group_name IS NULL THEN c.dsp_override
            ELSE COALESCE(l.dsp_group_name, l.dsp_name) END AS dsp_group_name,
       (SELECT p.business_line FROM product_rules p WHERE starts_with(r.product_type, p.product_prefix)
         ORDER BY length(p.product_prefix) DESC LIMIT 1) AS business_line,
       c.connection_type,
       COALESCE(c.is_partner, false) AS is_partner,
       CAST(r.net_imp_paid * 0.001 AS DOUBLE) AS revenue,
       r.total_response_bids, r.total_impressions
FROM bid_responses r
LEFT JOIN bidder_lookup l ON r.bidder_id = l.bidder_id AND r.channel_id = l.channel_name
LEFT JOIN channel_rules c ON r.channel_id = c.channel_id
