-- Department sheet with lower-cased, unaccented, untrimmed names.
SELECT strip_accents(lower(nombre)) AS departamento,
       latitud AS latitude_municipio,
       longitud AS longitude_municipio,
       strip_accents(lower(provincia)) AS provincia
FROM department_sheet
