SELECT chart AS report, position, label, value,
  if(chart = 'deaths_share', value / nullif(sum(value) OVER (PARTITION BY chart), 0) * 100, NULL)
    AS share_pct
FROM chart_lines
WHERE chart <> 'deaths_share' OR EXISTS (FROM country_totals)
