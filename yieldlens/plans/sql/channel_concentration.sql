-- Each channel's revenue per quarter and the part of it that comes from its largest DSP.
WITH sums AS (
  SELECT CAST(date_trunc('quarter', date) AS DATE) AS quarter, channel_id,
         CASE WHEN dsp_group_name NOT IN ('', 'nan') THEN dsp_group_name END AS dsp, COALESCE(SUM(revenue_gross), 0) AS rev
  FROM demand_daily
  WHERE date >= DATE '2025-01-01' AND date <= DATE '2026-08-07'
  GROUP BY ALL
), ranked AS (
  SELECT *, SUM(rev) OVER channel AS total,
         ROW_NUMBER() OVER (PARTITION BY quarter, channel_id ORDER BY dsp IS NULL, rev DESC, dsp) AS place
  FROM sums
  WINDOW channel AS (PARTITION BY quarter, channel_id)
)
SELECT quarter, channel_id, CAST(ROUND(total, 2) AS DOUBLE) AS revenue, dsp AS top_dsp,
       CASE WHEN dsp IS NOT NULL THEN CAST(ROUND(rev, 2) AS DOUBLE) END AS top_revenue,
       CASE WHEN dsp IS NOT NULL AND total > 0 THEN CAST(rev AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM ranked
WHERE place = 1
