-- Rows and NULL values per raw feed and column.
WITH cols AS (
  SELECT 'members' AS table_name, unnest(['member_id','name','email','tax_id','password_hash','birth_date','balance','registered_ts','active']) AS column_name
  UNION ALL SELECT 'transport_modes', unnest(['mode_id','name','mode_type','co2_kg_per_km','credits_per_km','active'])
  UNION ALL SELECT 'reward_catalog', unnest(['reward_id','name','description','cost','stock','partner','active'])
  UNION ALL SELECT 'trips', unnest(['trip_id','user_id','mode_id','origin','destination','distance_km','trip_ts','status','received_ts','seq'])
  UNION ALL SELECT 'redemption_requests', unnest(['seq','request_ts','user_id','reward_id'])
  UNION ALL SELECT 'credit_grants', unnest(['credit_id','user_id','trip_id','amount','source','credit_ts'])
),
nulls AS (
  SELECT 'members' AS t, count(*) AS n, unnest(['member_id','name','email','tax_id','password_hash','birth_date','balance','registered_ts','active']) AS c,
         unnest([count(*)-count(member_id), count(*)-count(name), count(*)-count(email), count(*)-count(tax_id), count(*)-count(password_hash), count(*)-count(birth_date), count(*)-count(balance), count(*)-count(registered_ts), count(*)-count(active)]) AS k
  FROM members
  UNION ALL
  SELECT 'transport_modes', count(*), unnest(['mode_id','name','mode_type','co2_kg_per_km','credits_per_km','active']),
         unnest([count(*)-count(mode_id), count(*)-count(name), count(*)-count(mode_type), count(*)-count(co2_kg_per_km), count(*)-count(credits_per_km), count(*)-count(active)])
  FROM transport_modes
  UNION ALL
  SELECT 'reward_catalog', count(*), unnest(['reward_id','name','description','cost','stock','partner','active']),
         unnest([count(*)-count(reward_id), count(*)-count(name), count(*)-count(description), count(*)-count(cost), count(*)-count(stock), count(*)-count(partner), count(*)-count(active)])
  FROM reward_catalog
  UNION ALL
  SELECT 'trips', count(*), unnest(['trip_id','user_id','mode_id','origin','destination','distance_km','trip_ts','status','received_ts','seq']),
         unnest([count(*)-count(trip_id), count(*)-count(user_id), count(*)-count(mode_id), count(*)-count(origin), count(*)-count(destination), count(*)-count(distance_km), count(*)-count(trip_ts), count(*)-count(status), count(*)-count(received_ts), count(*)-count(seq)])
  FROM trips
  UNION ALL
  SELECT 'redemption_requests', count(*), unnest(['seq','request_ts','user_id','reward_id']),
         unnest([count(*)-count(seq), count(*)-count(request_ts), count(*)-count(user_id), count(*)-count(reward_id)])
  FROM redemption_requests
  UNION ALL
  SELECT 'credit_grants', count(*), unnest(['credit_id','user_id','trip_id','amount','source','credit_ts']),
         unnest([count(*)-count(credit_id), count(*)-count(user_id), count(*)-count(trip_id), count(*)-count(amount), count(*)-count(source), count(*)-count(credit_ts)])
  FROM credit_grants
)
SELECT cols.table_name, cols.column_name, CAST(nulls.n AS BIGINT) AS row_count, CAST(nulls.k AS BIGINT) AS null_count
FROM cols JOIN nulls ON nulls.t = cols.table_name AND nulls.c = cols.column_name
