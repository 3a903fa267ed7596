-- Lookup keys listed more than once.
SELECT bidder_id, channel_name, CAST(COUNT(*) AS BIGINT) AS entries,
       CAST(COUNT(DISTINCT dsp_group_name) AS BIGINT) AS dsp_groups
FROM bidder_lookup
GROUP BY 1, 2
HAVING COUNT(*) >= 2
