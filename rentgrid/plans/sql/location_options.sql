-- Gazetteer names as slugs plus the fixed extras, sorted by code point.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY province_id ORDER BY fetched_at DESC, body DESC) AS rn
  FROM municipality_feed
), doc AS (
  SELECT from_json(body, '{"municipios":[{"nombre":"VARCHAR"}]}') AS d
  FROM ranked WHERE rn = 1 AND json_valid(body) AND body <> ''
), names AS (
  SELECT strip_accents(lower(regexp_replace(regexp_replace(unnest(d.municipios).nombre, '^\s+|\s+$', '', 'g'), ' +', ' ', 'g'))) AS nome FROM doc
  UNION
  SELECT strip_accents(lower(nombre)) FROM department_sheet
), slugs AS (
  SELECT replace(nome, ' ', '-') AS location FROM names WHERE nome IS NOT NULL
  UNION ALL SELECT 'buenos-aires' UNION ALL SELECT 'mendoza'
)
SELECT CAST(row_number() OVER (ORDER BY location COLLATE C) AS INTEGER) AS pos, location FROM slugs
