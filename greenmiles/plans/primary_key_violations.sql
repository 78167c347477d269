-- Ids delivered in more than one row, with their count of distinct versions.
WITH k AS (
  SELECT 'members' AS table_name, member_id AS row_key, count(*) AS row_count,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM members m2 WHERE m2.member_id = m.member_id)) AS version_count
  FROM members m WHERE member_id IS NOT NULL GROUP BY member_id HAVING count(*) > 1
  UNION ALL
  SELECT 'transport_modes', mode_id, count(*),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM transport_modes x WHERE x.mode_id = t.mode_id))
  FROM transport_modes t WHERE mode_id IS NOT NULL GROUP BY mode_id HAVING count(*) > 1
  UNION ALL
  SELECT 'reward_catalog', reward_id, count(*),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM reward_catalog x WHERE x.reward_id = r.reward_id))
  FROM reward_catalog r WHERE reward_id IS NOT NULL GROUP BY reward_id HAVING count(*) > 1
  UNION ALL
  SELECT 'trips', trip_id, count(*),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM trips x WHERE x.trip_id = t.trip_id))
  FROM trips t WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1
  UNION ALL
  SELECT 'credit_grants', credit_id, count(*),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_grants x WHERE x.credit_id = g.credit_id))
  FROM credit_grants g WHERE credit_id IS NOT NULL GROUP BY credit_id HAVING count(*) > 1
)
SELECT table_name, row_key, CAST(row_count AS BIGINT) AS row_count, CAST(version_count AS BIGINT) AS version_count FROM k
