-- Portal, type, city and page number recovered from each distinct recognised URL.
WITH u AS (SELECT DISTINCT url FROM page_snapshots),
a AS (
  SELECT url, 'portal_a' AS base,
         regexp_extract(url, '^https?://www\.portal-a\.example/(.*?)/alquiler/(.*?)\?(.*)', 1) AS tipo_imovel,
         regexp_extract(url, '^https?://www\.portal-a\.example/(.*?)/alquiler/(.*?)\?(.*)', 2) AS cidade,
         TRY_CAST(NULLIF(regexp_extract(regexp_extract(url, '^https?://www\.portal-a\.example/(.*?)/alquiler/(.*?)\?(.*)', 3), 'pagina-([0-9]+)', 1), '') AS INTEGER) AS page
  FROM u WHERE regexp_matches(url, '^https?://www\.portal-a\.example/(.*?)/alquiler/(.*?)\?(.*)')
),
z AS (
  SELECT url, 'portal_z' AS base,
         regexp_extract(url, '^https?://www\.portal-z\.example/(.*?)-alquiler-(.*?)(-pagina.*|).html', 1) AS tipo_imovel,
         regexp_extract(url, '^https?://www\.portal-z\.example/(.*?)-alquiler-(.*?)(-pagina.*|).html', 2) AS cidade,
         COALESCE(TRY_CAST(NULLIF(regexp_extract(regexp_extract(url, '^https?://www\.portal-z\.example/(.*?)-alquiler-(.*?)(-pagina.*|).html', 3), 'pagina-([0-9]+)', 1), '') AS INTEGER), 1) AS page
  FROM u WHERE regexp_matches(url, '^https?://www\.portal-z\.example/(.*?)-alquiler-(.*?)(-pagina.*|).html')
)
SELECT * FROM a UNION ALL SELECT * FROM z
