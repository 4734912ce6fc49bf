WITH RECURSIVE folded AS (
  SELECT location_id, trim(lower(province_state), ' ') AS name,
    trim(lower(country_region), ' ') AS country
  FROM dim_location
), shortened AS (
  SELECT *, [name[:i - 1] || name[i + 1:] FOR i IN range(1, length(name) + 1)] AS without_one
  FROM folded
), links AS (
  SELECT a.location_id AS here, b.location_id AS there
  FROM shortened AS a JOIN shortened AS b USING (country)
  WHERE a.name = b.name
    OR list_contains(a.without_one, b.name)
    OR list_contains(b.without_one, a.name)
    OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.without_one, b.without_one)])
), reachable AS (
  SELECT here, there FROM links
  UNION
  SELECT reachable.here, links.there FROM reachable JOIN links ON links.here = reachable.there
)
SELECT here AS location_id, min(there) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY ALL
