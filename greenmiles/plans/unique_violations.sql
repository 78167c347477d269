-- Alternate-key values held by at least two distinct ids (exact comparison).
SELECT table_name, column_name, value, CAST(key_count AS BIGINT) AS key_count, first_key FROM (
  SELECT 'members' AS table_name, 'email' AS column_name, email AS value, count(DISTINCT member_id) AS key_count, min(member_id) AS first_key
  FROM members WHERE email IS NOT NULL AND email <> '' AND member_id IS NOT NULL GROUP BY email
  UNION ALL
  SELECT 'members', 'tax_id', tax_id, count(DISTINCT member_id), min(member_id)
  FROM members WHERE tax_id IS NOT NULL AND tax_id <> '' AND member_id IS NOT NULL GROUP BY tax_id
  UNION ALL
  SELECT 'transport_modes', 'name', name, count(DISTINCT mode_id), min(mode_id)
  FROM transport_modes WHERE name IS NOT NULL AND name <> '' AND mode_id IS NOT NULL GROUP BY name
  UNION ALL
  SELECT 'reward_catalog', 'name', name, count(DISTINCT reward_id), min(reward_id)
  FROM reward_catalog WHERE name IS NOT NULL AND name <> '' AND reward_id IS NOT NULL GROUP BY name
) WHERE key_count >= 2
