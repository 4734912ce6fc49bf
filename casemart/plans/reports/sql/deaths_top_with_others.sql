SELECT position, label AS country_region, value AS total_deaths,
  value / nullif(sum(value) OVER (), 0) * 100 AS share_pct
FROM chart_lines
WHERE chart = 'deaths_share' AND EXISTS (FROM country_totals)
