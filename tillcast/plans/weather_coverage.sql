-- weather coverage
SELECT CAST(year(f.date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n_orders,
       CAST(count(*) FILTER (WHERE f.temp IS NOT NULL AND f.cloudcover IS NOT NULL AND f.precip IS NOT NULL) AS BIGINT) AS complete,
       CAST(count(*) FILTER (WHERE w.date IS NOT NULL AND (f.temp IS NULL OR f.cloudcover IS NULL OR f.precip IS NULL)) AS BIGINT) AS partial,
       CAST(count(*) FILTER (WHERE w.date IS NULL) AS BIGINT) AS missing
FROM order_facts f LEFT JOIN weather w ON w.date = f.date GROUP BY 1
