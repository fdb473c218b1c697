-- order stage counts
SELECT 'purchases' AS stage, CAST(count(*) AS BIGINT) AS n_rows FROM p
UNION ALL SELECT 'first_payments', count(*) FROM pay
UNION ALL SELECT 'first_items', count(*) FROM line
UNION ALL SELECT 'translated_first_items', count(*) FROM line JOIN products pr USING (product_id)
  JOIN tr ON tr.product_category_name = pr.product_category_name
UNION ALL SELECT 'joined', count(*) FROM joined
UNION ALL SELECT 'complete', count(*) FROM order_facts
UNION ALL SELECT 'with_weather', count(*) FROM order_facts
  WHERE temp IS NOT NULL AND cloudcover IS NOT NULL AND precip IS NOT NULL
UNION ALL SELECT 'holiday', count(*) FROM order_facts WHERE is_holiday
