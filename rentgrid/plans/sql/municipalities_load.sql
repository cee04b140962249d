-- Municipalities of the latest valid response per province.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY province_id ORDER BY fetched_at DESC, body DESC) AS rn
  FROM municipality_feed
), latest AS (
  SELECT body FROM ranked WHERE rn = 1 AND json_valid(body) AND body <> ''
), doc AS (
  SELECT from_json(body, '{"cantidad":"BIGINT","parametros":{"provincia":["VARCHAR"]},"municipios":[{"id":"VARCHAR","nombre":"VARCHAR","centroide":{"lat":"DOUBLE","lon":"DOUBLE"}}]}') AS d
  FROM latest
), m AS (
  SELECT unnest(d.municipios) AS m, d.parametros.provincia[1] AS id_provincia, d.cantidad AS cantidad FROM doc
)
SELECT m.id AS id_municipio, m.nombre AS municipio, m.centroide.lat AS latitude_municipio,
       m.centroide.lon AS longitude_municipio, id_provincia, cantidad AS municipios_provincia
FROM m
