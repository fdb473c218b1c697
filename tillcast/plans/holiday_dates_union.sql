-- holiday dates union
SELECT 'response' AS origin, TRY_CAST(h.date AS DATE) AS date, h.name AS name,
       array_to_string(h.type, ', ') AS type, CAST(year AS INTEGER) AS year
FROM (SELECT year, unnest(from_json(json_extract(body, '$.holidays'),
                                    '[{"date":"VARCHAR","name":"VARCHAR","type":["VARCHAR"]}]')) AS h
      FROM api_responses WHERE source = 'holidays' AND status = 200)
UNION ALL
SELECT 'calendar', TRY_CAST(strptime("Date", '%Y-%m-%d') AS DATE), name, CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER)
FROM holiday_calendar
