-- Text longer in UTF-8 bytes than its ledger column.
SELECT table_name, row_key, column_name, CAST(max(byte_length) AS INTEGER) AS byte_length FROM (
  SELECT 'members' AS table_name, member_id AS row_key, c.column_name, c.byte_length
  FROM members, LATERAL (SELECT * FROM (VALUES ('name', strlen(name), 120), ('email', strlen(email), 150),
       ('tax_id', strlen(tax_id), 11), ('password_hash', strlen(password_hash), 255), ('active', strlen(active), 1))
       v(column_name, byte_length, lim) WHERE byte_length > lim) c
  UNION ALL
  SELECT 'transport_modes', mode_id, c.column_name, c.byte_length
  FROM transport_modes, LATERAL (SELECT * FROM (VALUES ('name', strlen(name), 60), ('mode_type', strlen(mode_type), 30),
       ('active', strlen(active), 1)) v(column_name, byte_length, lim) WHERE byte_length > lim) c
  UNION ALL
  SELECT 'reward_catalog', reward_id, c.column_name, c.byte_length
  FROM reward_catalog, LATERAL (SELECT * FROM (VALUES ('name', strlen(name), 120), ('description', strlen(description), 400),
       ('partner', strlen(partner), 120), ('active', strlen(active), 1)) v(column_name, byte_length, lim) WHERE byte_length > lim) c
  UNION ALL
  SELECT 'trips', trip_id, c.column_name, c.byte_length
  FROM trips, LATERAL (SELECT * FROM (VALUES ('origin', strlen(origin), 120), ('destination', strlen(destination), 120),
       ('status', strlen(status), 15)) v(column_name, byte_length, lim) WHERE byte_length > lim) c
) GROUP BY table_name, row_key, column_name
