-- One current answer per exact query string.
SELECT geo_query, latitude, longitude, resolved_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY geo_query
    ORDER BY resolved_at DESC,
             (latitude IS NOT NULL AND longitude IS NOT NULL) DESC,
             latitude ASC NULLS LAST,
             longitude ASC NULLS LAST) AS rn
  FROM address_book
) WHERE rn = 1
