-- References to a parent id that no raw parent row carries; NULL passes.
SELECT DISTINCT * FROM (
  SELECT 'trips' AS child_table, 'user_id' AS child_column, trip_id AS row_key, user_id AS missing_value
  FROM trips WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
  UNION ALL
  SELECT 'trips', 'mode_id', trip_id, mode_id
  FROM trips WHERE mode_id IS NOT NULL AND mode_id NOT IN (SELECT mode_id FROM transport_modes WHERE mode_id IS NOT NULL)
  UNION ALL
  SELECT 'credit_grants', 'user_id', credit_id, user_id
  FROM credit_grants WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
  UNION ALL
  SELECT 'credit_grants', 'trip_id', credit_id, trip_id
  FROM credit_grants WHERE trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM trips WHERE trip_id IS NOT NULL)
)
