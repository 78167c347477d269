-- Valid rewards; in id order a repeated name is refused.
WITH d AS (SELECT DISTINCT * FROM reward_catalog),
v AS (
  SELECT reward_id, name, nullif(description, '') AS description, cost, stock, nullif(partner, '') AS partner, active FROM d
  WHERE reward_id IS NOT NULL AND nullif(name, '') IS NOT NULL AND cost IS NOT NULL AND stock IS NOT NULL
    AND nullif(active, '') IS NOT NULL AND strlen(name) <= 120
    AND coalesce(strlen(partner), 0) <= 120 AND coalesce(strlen(description), 0) <= 400
    AND cost > 0 AND stock BETWEEN 0 AND 999999 AND active IN ('S', 'N')
    AND reward_id IN (SELECT reward_id FROM d GROUP BY reward_id HAVING count(*) = 1)
)
SELECT * FROM v WHERE reward_id = (SELECT min(reward_id) FROM v v2 WHERE v2.name = v.name)
