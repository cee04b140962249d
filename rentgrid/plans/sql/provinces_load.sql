-- Provinces of the latest province document, ranked by id.
WITH latest AS (
  SELECT body FROM province_feed ORDER BY fetched_at DESC, body DESC LIMIT 1
), p AS (
  SELECT unnest(from_json(body, '{"provincias":[{"id":"VARCHAR","nombre":"VARCHAR","centroide":{"lat":"DOUBLE","lon":"DOUBLE"}}]}').provincias) AS p
  FROM latest
)
SELECT CAST(row_number() OVER (ORDER BY p.id, p.nombre) AS INTEGER) AS rank,
       p.id AS id, p.nombre AS provincia, p.centroide.lat AS latitude, p.centroide.lon AS longitude
FROM p
