-- Trip values in stored form; rows that cannot fit are left out.
SELECT seq, trip_id, user_id, mode_id, origin, destination, CAST(dist AS DECIMAL(8,2)) AS distance_km, trip_ts, status
FROM (
  SELECT DISTINCT seq, trip_id, user_id, mode_id,
         nullif(origin, '') AS origin, nullif(destination, '') AS destination,
         round(distance_km, 2) AS dist, trip_ts, nullif(status, '') AS status, received_ts
  FROM trips
)
WHERE (dist IS NULL OR abs(dist) <= 999999.99)
  AND coalesce(strlen(origin), 0) <= 120 AND coalesce(strlen(destination), 0) <= 120
  AND coalesce(strlen(status), 0) <= 15
