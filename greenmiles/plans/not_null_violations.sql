-- Required columns left NULL or empty ('' only; blanks are a value).
SELECT DISTINCT table_name, row_key, column_name FROM (
  SELECT 'members' AS table_name, member_id AS row_key, unnest([
    CASE WHEN member_id IS NULL THEN 'member_id' END,
    CASE WHEN name IS NULL OR name = '' THEN 'name' END,
    CASE WHEN email IS NULL OR email = '' THEN 'email' END,
    CASE WHEN tax_id IS NULL OR tax_id = '' THEN 'tax_id' END,
    CASE WHEN password_hash IS NULL OR password_hash = '' THEN 'password_hash' END,
    CASE WHEN birth_date IS NULL THEN 'birth_date' END,
    CASE WHEN balance IS NULL THEN 'balance' END,
    CASE WHEN registered_ts IS NULL THEN 'registered_ts' END,
    CASE WHEN active IS NULL OR active = '' THEN 'active' END]) AS column_name
  FROM members
  UNION ALL
  SELECT 'transport_modes', mode_id, unnest([
    CASE WHEN mode_id IS NULL THEN 'mode_id' END,
    CASE WHEN name IS NULL OR name = '' THEN 'name' END,
    CASE WHEN mode_type IS NULL OR mode_type = '' THEN 'mode_type' END,
    CASE WHEN co2_kg_per_km IS NULL THEN 'co2_kg_per_km' END,
    CASE WHEN credits_per_km IS NULL THEN 'credits_per_km' END,
    CASE WHEN active IS NULL OR active = '' THEN 'active' END])
  FROM transport_modes
  UNION ALL
  SELECT 'reward_catalog', reward_id, unnest([
    CASE WHEN reward_id IS NULL THEN 'reward_id' END,
    CASE WHEN name IS NULL OR name = '' THEN 'name' END,
    CASE WHEN cost IS NULL THEN 'cost' END,
    CASE WHEN stock IS NULL THEN 'stock' END,
    CASE WHEN active IS NULL OR active = '' THEN 'active' END])
  FROM reward_catalog
  UNION ALL
  SELECT 'trips', trip_id, unnest([
    CASE WHEN trip_id IS NULL THEN 'trip_id' END,
    CASE WHEN user_id IS NULL THEN 'user_id' END,
    CASE WHEN mode_id IS NULL THEN 'mode_id' END,
    CASE WHEN origin IS NULL OR origin = '' THEN 'origin' END,
    CASE WHEN destination IS NULL OR destination = '' THEN 'destination' END,
    CASE WHEN distance_km IS NULL THEN 'distance_km' END,
    CASE WHEN trip_ts IS NULL THEN 'trip_ts' END,
    CASE WHEN status IS NULL OR status = '' THEN 'status' END])
  FROM trips
  UNION ALL
  SELECT 'credit_grants', credit_id, unnest([
    CASE WHEN credit_id IS NULL THEN 'credit_id' END,
    CASE WHEN user_id IS NULL THEN 'user_id' END,
    CASE WHEN amount IS NULL THEN 'amount' END,
    CASE WHEN source IS NULL OR source = '' THEN 'source' END,
    CASE WHEN credit_ts IS NULL THEN 'credit_ts' END])
  FROM credit_grants
) WHERE column_name IS NOT NULL
