-- Local wall-clock stamp and date parts of each distinct fetch instant.
WITH t AS (SELECT DISTINCT fetched_at FROM page_snapshots),
l AS (SELECT fetched_at, timezone('America/Sao_Paulo', fetched_at) AS local FROM t)
SELECT fetched_at,
       strftime(local, '%Y-%m-%d %H:%M:%S') AS data,
       CAST(year(local) AS VARCHAR) AS ano,
       CAST(month(local) AS VARCHAR) AS mes,
       CAST(day(local) AS VARCHAR) AS dia
FROM l
