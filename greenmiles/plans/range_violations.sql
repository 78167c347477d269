-- Numbers outside their allowed range or stored size; NULL passes.
SELECT DISTINCT * FROM (
  SELECT 'members' AS table_name, member_id AS row_key, 'balance' AS column_name FROM members WHERE balance < 0
  UNION ALL SELECT 'transport_modes', mode_id, 'co2_kg_per_km' FROM transport_modes WHERE co2_kg_per_km < 0
  UNION ALL SELECT 'transport_modes', mode_id, 'credits_per_km' FROM transport_modes WHERE credits_per_km < 0
  UNION ALL SELECT 'reward_catalog', reward_id, 'cost' FROM reward_catalog WHERE cost <= 0
  UNION ALL SELECT 'reward_catalog', reward_id, 'stock' FROM reward_catalog WHERE stock < 0 OR stock > 999999
  UNION ALL SELECT 'trips', trip_id, 'distance_km' FROM trips
    WHERE round(distance_km, 2) <= 0 OR round(distance_km, 2) > 999999.99
  UNION ALL SELECT 'credit_grants', credit_id, 'amount' FROM credit_grants WHERE amount <= 0
)
