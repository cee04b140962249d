-- Departments with the province whose folded name equals theirs.
WITH pdoc AS (
  SELECT unnest(from_json(body, '{"provincias":[{"id":"VARCHAR","nombre":"VARCHAR","centroide":{"lat":"DOUBLE","lon":"DOUBLE"}}]}').provincias) AS p
  FROM (SELECT body FROM province_feed ORDER BY fetched_at DESC, body DESC LIMIT 1)
), prov AS (
  SELECT strip_accents(lower(p.nombre)) AS folded, p.id AS id, p.centroide.lat AS lat, p.centroide.lon AS lon,
         row_number() OVER (PARTITION BY strip_accents(lower(p.nombre)) ORDER BY p.id, p.nombre) AS rn
  FROM pdoc
), dept AS (
  SELECT strip_accents(lower(nombre)) AS departamento, latitud AS latitude_municipio,
         longitud AS longitude_municipio, strip_accents(lower(provincia)) AS provincia
  FROM department_sheet
)
SELECT dept.departamento, dept.latitude_municipio, dept.longitude_municipio, dept.provincia,
       prov.id AS id_provincia, prov.lat AS latitude_provincia, prov.lon AS longitude_provincia
FROM dept LEFT JOIN (SELECT * FROM prov WHERE rn = 1) prov ON dept.provincia = prov.folded
