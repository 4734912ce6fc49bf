SELECT position, label AS country_region, value AS total_deaths
FROM chart_lines
WHERE chart = 'deaths_share' AND position <= 5
