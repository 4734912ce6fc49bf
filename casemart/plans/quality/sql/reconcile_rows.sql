WITH source AS (
  SELECT full_date, province_state, country_region, confirmed, deaths, recovered, count(*) AS copies
  FROM staged_reports GROUP BY ALL
), warehouse AS (
  SELECT full_date, province_state, country_region, confirmed, deaths, recovered, count(*) AS copies
  FROM flat_facts GROUP BY ALL
)
SELECT full_date, province_state, country_region, confirmed, deaths, recovered,
  coalesce(source.copies, 0) AS source_copies, coalesce(warehouse.copies, 0) AS warehouse_copies
FROM source
FULL JOIN warehouse USING (full_date, province_state, country_region, confirmed, deaths, recovered)
WHERE source.copies IS DISTINCT FROM warehouse.copies
