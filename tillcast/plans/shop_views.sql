-- Views of the fact build in plain SQL over the landed shop tables; each query statement builds on them.
p AS (SELECT DISTINCT * FROM purchases),
pay AS (
  SELECT * FROM (SELECT DISTINCT * FROM purchase_payments)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY payment_sequential) = 1),
line AS (
  SELECT * FROM (SELECT DISTINCT * FROM purchase_lines)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) = 1),
tr AS (
  SELECT DISTINCT product_category_name, product_category_name_english,
    CASE
      WHEN product_category_name_english IN ('art', 'arts_and_craftmanship', 'cds_dvds_musicals', 'dvds_blu_ray', 'flowers') THEN 'arts'
      WHEN product_category_name_english IN ('auto') THEN 'auto'
      WHEN product_category_name_english IN ('books_general_interest', 'books_imported', 'books_technical') THEN 'books'
      WHEN product_category_name_english IN ('construction_tools_construction', 'construction_tools_garden', 'construction_tools_lights', 'construction_tools_safety', 'construction_tools_tools', 'garden_tools', 'home_construction') THEN 'construction'
      WHEN product_category_name_english IN ('air_conditioning', 'audio', 'cine_photo', 'computers', 'computers_accessories', 'consoles_games', 'electronics', 'home_appliances', 'small_appliances', 'small_appliances_home_oven_and_coffee', 'tablets_printing_image') THEN 'electronics'
      WHEN product_category_name_english IN ('fashio_female_clothing', 'fashion_bags_accessories', 'fashion_childrens_clothes', 'fashion_male_clothing', 'fashion_shoes', 'fashion_sport', 'fashion_underwear_beach') THEN 'fashion'
      WHEN product_category_name_english IN ('drinks', 'food', 'food_drink', 'la_cuisine') THEN 'food'
      WHEN product_category_name_english IN ('bed_bath_table', 'furniture_bedroom', 'furniture_decor', 'furniture_mattress_and_upholstery', 'kitchen_dining_laundry_garden_furniture', 'office_furniture') THEN 'furniture'
      WHEN product_category_name_english IN ('health_beauty', 'perfumery') THEN 'health'
      WHEN product_category_name_english IN ('home_appliances_2', 'home_comfort', 'home_comfort_2', 'housewares') THEN 'homeware'
      WHEN product_category_name_english IN ('music', 'musical_instruments') THEN 'music'
      ELSE 'other' END AS category_combined
  FROM category_names),
joined AS (
  SELECT p.order_id, p.customer_id, p.order_status, p.order_purchase_timestamp, p.order_approved_at,
         p.order_delivered_carrier_date, p.order_delivered_customer_date, p.order_estimated_delivery_date,
         pay.payment_sequential, pay.payment_type, pay.payment_installments, pay.payment_value,
         line.order_item_id, line.product_id, line.seller_id, line.shipping_limit_date, line.price,
         line.freight_value, pr.product_category_name, pr.product_name_lenght, pr.product_description_lenght,
         pr.product_photos_qty, pr.product_weight_g, pr.product_length_cm, pr.product_height_cm,
         pr.product_width_cm, tr.product_category_name_english, tr.category_combined
  FROM p
  LEFT JOIN pay ON pay.order_id = p.order_id
  LEFT JOIN line ON line.order_id = p.order_id
  LEFT JOIN products pr ON pr.product_id = line.product_id
  LEFT JOIN tr ON tr.product_category_name = pr.product_category_name),
complete AS (SELECT * FROM joined WHERE COLUMNS(*) IS NOT NULL),
wdays AS (
  SELECT r.fetched_at, unnest(from_json(json_extract(r.body, '$.locations."Vale Alto".values'),
         '[{"datetimeStr":"VARCHAR","temp":"DOUBLE","cloudcover":"DOUBLE","precip":"DOUBLE"}]'), recursive := true)
  FROM api_responses r WHERE r.source = 'weather' AND r.status = 200),
weather AS (
  SELECT CAST(substr(datetimeStr, 1, 10) AS DATE) AS date, temp, cloudcover, precip
  FROM wdays
  QUALIFY row_number() OVER (PARTITION BY CAST(substr(datetimeStr, 1, 10) AS DATE)
                             ORDER BY fetched_at DESC, temp DESC NULLS LAST, cloudcover DESC NULLS LAST, precip DESC NULLS LAST) = 1),
hol AS (SELECT DISTINCT TRY_CAST(strptime("Date", '%Y-%m-%d') AS DATE) AS date FROM holiday_calendar),
order_facts AS (
SELECT c.order_id, c.customer_id, c.order_purchase_timestamp, c.price, c.payment_value, c.category_combined,
       CASE WHEN c.payment_value < c.price THEN 1 ELSE 0 END AS promotion_flag,
       CAST(c.order_purchase_timestamp AS DATE) AS date, w.temp, w.cloudcover, w.precip,
       (CAST(c.order_purchase_timestamp AS DATE) IN (SELECT date FROM hol WHERE date IS NOT NULL)) AS is_holiday
FROM complete c LEFT JOIN weather w ON w.date = CAST(c.order_purchase_timestamp AS DATE))
, weekly AS (
  SELECT date + CAST((7 - isodow(date)) % 7 AS INTEGER) AS week_end, payment_value, category_combined, order_id
  FROM order_facts),
weekly_sums AS (SELECT week_end, SUM(payment_value) AS v FROM weekly GROUP BY week_end),
weekly_revenue AS (
  SELECT s.week_end, CAST(COALESCE(a.v, 0) AS DOUBLE) AS payment_value
  FROM (SELECT CAST(unnest(generate_series(CAST(MIN(week_end) AS TIMESTAMP), CAST(MAX(week_end) AS TIMESTAMP),
                                           INTERVAL 7 DAY)) AS DATE) AS week_end FROM weekly_sums) s
  LEFT JOIN weekly_sums a USING (week_end)),
weekly_split AS (
  SELECT week_end, position, CASE WHEN position <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split,
         payment_value, log_payment_value
  FROM (SELECT week_end, payment_value, ln(payment_value) AS log_payment_value,
               CAST(row_number() OVER (ORDER BY week_end) AS INTEGER) AS position, count(*) OVER () AS n
        FROM weekly_revenue WHERE week_end >= DATE '2017-01-01' AND payment_value > 0)),
weekly_means AS (
  SELECT avg(payment_value) FILTER (WHERE split = 'train') AS raw,
         exp(avg(log_payment_value) FILTER (WHERE split = 'train')) AS log
  FROM weekly_split),
weekly_test AS (
  SELECT week_end, CAST(row_number() OVER (ORDER BY week_end) AS INTEGER) AS step, payment_value AS actual
  FROM weekly_split WHERE split = 'test'),
daily_panel AS (
  SELECT date, category_combined, CAST(SUM(payment_value) AS DOUBLE) AS payment_value,
         arg_min(is_holiday, order_id) AS is_holiday, arg_min(promotion_flag, order_id) AS promotion_flag,
         arg_min(temp, order_id) AS temp, arg_min(cloudcover, order_id) AS cloudcover,
         arg_min(precip, order_id) AS precip
  FROM order_facts WHERE temp IS NOT NULL AND cloudcover IS NOT NULL AND precip IS NOT NULL
  GROUP BY date, category_combined),
first_seen AS (
  SELECT category_combined, first_seen,
         CAST(row_number() OVER (ORDER BY first_seen, category_combined) AS INTEGER) AS rank
  FROM (SELECT category_combined, MIN(date) AS first_seen FROM daily_panel GROUP BY category_combined)),
top_panel AS (
  SELECT * FROM daily_panel WHERE category_combined IN (SELECT category_combined FROM first_seen WHERE rank <= 12)),
scaled AS (
  SELECT *, CASE WHEN hi = lo THEN 0.0 ELSE (payment_value - lo) / (hi - lo) END AS sales_scaled,
         [CAST(CAST(is_holiday AS INTEGER) AS DOUBLE), CAST(promotion_flag AS DOUBLE), temp, cloudcover, precip] AS features
  FROM (SELECT *, MIN(payment_value) OVER (PARTITION BY category_combined) AS lo,
               MAX(payment_value) OVER (PARTITION BY category_combined) AS hi FROM top_panel)),
samples AS (
  SELECT category_combined, date, x, sales_scaled AS y, lo, hi FROM (
    SELECT *, list(features) OVER (PARTITION BY category_combined ORDER BY date
                                   ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS x FROM scaled)
  WHERE len(x) = 30),
sample_split AS (
  SELECT *, CASE WHEN sample_position <= floor(0.8 * m) THEN 'train' ELSE 'test' END AS split
  FROM (SELECT *, CAST(row_number() OVER (PARTITION BY category_combined ORDER BY date) AS INTEGER) AS sample_position,
               count(*) OVER (PARTITION BY category_combined) AS m FROM samples))
