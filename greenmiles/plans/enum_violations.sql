-- Coded values outside their lists (exact match; NULL is not a violation).
SELECT DISTINCT * FROM (
  SELECT 'members' AS table_name, member_id AS row_key, 'active' AS column_name, active AS value
  FROM members WHERE active IS NOT NULL AND active NOT IN ('S', 'N')
  UNION ALL
  SELECT 'transport_modes', mode_id, 'mode_type', mode_type FROM transport_modes
  WHERE mode_type IS NOT NULL AND mode_type NOT IN ('ONIBUS', 'METRO', 'TREM', 'BIKE', 'PATINETE', 'VLT', 'CARONA')
  UNION ALL
  SELECT 'transport_modes', mode_id, 'active', active FROM transport_modes WHERE active IS NOT NULL AND active NOT IN ('S', 'N')
  UNION ALL
  SELECT 'reward_catalog', reward_id, 'active', active FROM reward_catalog WHERE active IS NOT NULL AND active NOT IN ('S', 'N')
  UNION ALL
  SELECT 'trips', trip_id, 'status', status FROM trips
  WHERE status IS NOT NULL AND status NOT IN ('CONFIRMADA', 'PENDENTE', 'CANCELADA')
  UNION ALL
  SELECT 'credit_grants', credit_id, 'source', source FROM credit_grants
  WHERE source IS NOT NULL AND source NOT IN ('VIAGEM', 'BONUS', 'AJUSTE')
)
