-- Queries that received more than one distinct answer (NULL equals NULL).
SELECT geo_query,
       COUNT(DISTINCT {'lat': latitude, 'lon': longitude}) AS answers,
       COUNT(*) AS rows,
       MIN(resolved_at) AS first_resolved,
       MAX(resolved_at) AS last_resolved
FROM address_book
GROUP BY geo_query
HAVING COUNT(DISTINCT {'lat': latitude, 'lon': longitude}) > 1
