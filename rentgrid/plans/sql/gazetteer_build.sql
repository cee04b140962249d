-- One province per place name: municipality pairs beat department pairs; among
-- pairs of one kind the pair whose first position is last wins.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY province_id ORDER BY fetched_at DESC, body DESC) AS rn
  FROM municipality_feed
), doc AS (
  SELECT from_json(body, '{"parametros":{"provincia":["VARCHAR"]},"municipios":[{"nombre":"VARCHAR"}]}') AS d
  FROM ranked WHERE rn = 1 AND json_valid(body) AND body <> ''
), m AS (
  SELECT unnest(d.municipios).nombre AS nombre, generate_subscripts(d.municipios, 1) AS pos,
         d.parametros.provincia[1] AS id_provincia
  FROM doc
), pdoc AS (
  SELECT unnest(from_json(body, '{"provincias":[{"id":"VARCHAR","nombre":"VARCHAR"}]}').provincias) AS p
  FROM (SELECT body FROM province_feed ORDER BY fetched_at DESC, body DESC LIMIT 1)
), prov AS (
  SELECT p.id AS id, p.nombre AS provincia, row_number() OVER (PARTITION BY p.id ORDER BY p.nombre) AS rn FROM pdoc
), prov_folded AS (
  SELECT strip_accents(lower(p.nombre)) AS folded, p.id AS id,
         row_number() OVER (PARTITION BY strip_accents(lower(p.nombre)) ORDER BY p.id, p.nombre) AS rn
  FROM pdoc
), muni_pairs AS (
  SELECT strip_accents(lower(regexp_replace(regexp_replace(m.nombre, '^\s+|\s+$', '', 'g'), ' +', ' ', 'g'))) AS nome,
         strip_accents(lower(regexp_replace(regexp_replace(prov.provincia, '^\s+|\s+$', '', 'g'), ' +', ' ', 'g'))) AS provincia,
         1 AS kind, m.id_provincia AS k1, m.pos AS k2
  FROM m LEFT JOIN (SELECT * FROM prov WHERE rn = 1) prov ON m.id_provincia = prov.id
), sheet AS (
  SELECT *, row_number() OVER () AS sheet_row FROM department_sheet
), dept_pairs AS (
  SELECT strip_accents(lower(nombre)) AS nome, strip_accents(lower(provincia)) AS provincia,
         0 AS kind, '' AS k1, sheet_row AS k2
  FROM sheet
), pairs AS (
  SELECT nome, provincia, kind, min((k1, k2)) AS first_pos
  FROM (SELECT * FROM muni_pairs UNION ALL SELECT * FROM dept_pairs)
  WHERE nome IS NOT NULL
  GROUP BY nome, provincia, kind
)
SELECT nome, arg_max(provincia, (kind, first_pos)) AS provincia,
       CASE WHEN max(kind) = 1 THEN 'municipio' ELSE 'departamento' END AS source
FROM pairs
GROUP BY nome
