-- enrich weather
SELECT d.date, w.temp, w.cloudcover, w.precip, w.date IS NOT NULL AS has_weather
FROM (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS date FROM purchases) d
LEFT JOIN weather w ON w.date = d.date
