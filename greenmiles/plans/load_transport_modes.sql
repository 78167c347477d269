-- Valid modes; in id order a repeated name is refused.
WITH d AS (SELECT DISTINCT * FROM transport_modes),
v AS (
  SELECT * FROM d
  WHERE mode_id IS NOT NULL AND nullif(name, '') IS NOT NULL AND nullif(mode_type, '') IS NOT NULL
    AND co2_kg_per_km IS NOT NULL AND credits_per_km IS NOT NULL AND nullif(active, '') IS NOT NULL
    AND strlen(name) <= 60 AND mode_type IN ('ONIBUS', 'METRO', 'TREM', 'BIKE', 'PATINETE', 'VLT', 'CARONA')
    AND active IN ('S', 'N') AND co2_kg_per_km >= 0 AND credits_per_km >= 0
    AND mode_id IN (SELECT mode_id FROM d GROUP BY mode_id HAVING count(*) = 1)
)
SELECT mode_id, name, mode_type, co2_kg_per_km, credits_per_km, active FROM v
WHERE mode_id = (SELECT min(mode_id) FROM v v2 WHERE v2.name = v.name)
