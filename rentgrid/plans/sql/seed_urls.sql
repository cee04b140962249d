-- First-page URL of every portal, type and city a saved search asks for.
WITH p AS (
  SELECT DISTINCT request_id, unnest(portals) AS base, cities, types FROM search_requests
), c AS (
  SELECT DISTINCT request_id, base, unnest(cities) AS cidade, types FROM p
), t AS (
  SELECT DISTINCT request_id, base, cidade, unnest(types) AS tipo_imovel FROM c
)
SELECT request_id, base, tipo_imovel, cidade,
       CASE base
         WHEN 'portal_a' THEN 'https://www.portal-a.example/' || tipo_imovel || '/alquiler/' || cidade || '?pagina-1'
         ELSE 'https://www.portal-z.example/' || tipo_imovel || '-alquiler-' || cidade || '-pagina-1.html'
       END AS url
FROM t
WHERE base IN ('portal_a', 'portal_z')
