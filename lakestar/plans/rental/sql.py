"""Reference SQL (DuckDB dialect) for the rental queries, over views named
like the raw tables.  Tests run these next to the Spark queries."""

# Star tables as common table expressions over the normalised tables.
STAR_CTES = """
WITH dim_movie AS (
  SELECT f.film_id AS movie_key, f.film_id, f.title, f.description, f.release_year,
         rtrim(l.name) AS language, rtrim(o.name) AS original_language,
         f.rental_duration, f.length, f.rating, f.special_features
  FROM film f JOIN film_language l ON f.language_id = l.language_id
  LEFT JOIN film_language o ON f.original_language_id = o.language_id),
dim_customer AS (
  SELECT p.customer_id AS customer_key, p.customer_id, p.first_name, p.last_name, p.email,
         a.address, a.address2, a.district, a.city, a.country, a.postal_code, a.phone,
         CAST(p.active AS INTEGER) AS active, p.create_date,
         DATE '2022-10-01' AS start_date, DATE '2022-10-01' AS end_date
  FROM patron p JOIN address a ON p.address_id = a.address_id),
dim_store AS (
  SELECT s.store_id AS store_key, s.store_id, a.address, a.address2, a.district, a.city,
         a.country, a.postal_code, s.manager_first_name, s.manager_last_name,
         DATE '2022-10-01' AS start_date, DATE '2022-10-01' AS end_date
  FROM rental_store s JOIN address a ON s.address_id = a.address_id),
dim_date AS (
  SELECT DISTINCT CAST(strftime(CAST(payment_date AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
         CAST(payment_date AS DATE) AS date,
         CAST(year(payment_date) AS SMALLINT) AS year,
         CAST(quarter(payment_date) AS SMALLINT) AS quarter,
         CAST(month(payment_date) AS SMALLINT) AS month,
         CAST(day(payment_date) AS SMALLINT) AS day,
         CAST(week(payment_date) AS SMALLINT) AS week,
         isodow(payment_date) IN (6, 7) AS is_weekend
  FROM payment),
fact_sales AS (
  SELECT pay.payment_id,
         CAST(strftime(CAST(pay.payment_date AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
         pay.customer_id AS customer_key, i.film_id AS movie_key, i.store_id AS store_key,
         CAST(pay.amount AS DECIMAL(18, 2)) AS sales_amount
  FROM payment pay JOIN rental r ON pay.rental_id = r.rental_id
  JOIN inventory i ON r.inventory_id = i.inventory_id
  WHERE i.film_id IN (SELECT movie_key FROM dim_movie)
    AND i.store_id IN (SELECT store_key FROM dim_store)
    AND pay.customer_id IN (SELECT customer_key FROM dim_customer))
"""

DIM_DATE = STAR_CTES + "SELECT * FROM dim_date"
DIM_CUSTOMER = STAR_CTES + "SELECT * FROM dim_customer"
DIM_MOVIE = STAR_CTES + "SELECT * FROM dim_movie"
DIM_STORE = STAR_CTES + "SELECT * FROM dim_store"
FACT_SALES_WITHOUT_KEY = STAR_CTES + "SELECT * FROM fact_sales"

RENTAL_STAR_COUNTS = STAR_CTES + """
SELECT 'dim_date' AS table_name, count(*) AS rows FROM dim_date
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_movie', count(*) FROM dim_movie
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
"""

RENTAL_STAR_CHECKS = STAR_CTES + """
SELECT 'dim_date_key' AS "check", (SELECT count(*) FROM (SELECT date_key FROM dim_date GROUP BY 1 HAVING count(*) > 1)) AS observed
UNION ALL SELECT 'dim_customer_key', (SELECT count(*) FROM (SELECT customer_key FROM dim_customer GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_movie_key', (SELECT count(*) FROM (SELECT movie_key FROM dim_movie GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_store_key', (SELECT count(*) FROM (SELECT store_key FROM dim_store GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fact_date_fk', (SELECT count(*) FROM fact_sales WHERE date_key NOT IN (SELECT date_key FROM dim_date))
UNION ALL SELECT 'fact_customer_fk', (SELECT count(*) FROM fact_sales WHERE customer_key NOT IN (SELECT customer_key FROM dim_customer))
UNION ALL SELECT 'fact_movie_fk', (SELECT count(*) FROM fact_sales WHERE movie_key NOT IN (SELECT movie_key FROM dim_movie))
UNION ALL SELECT 'fact_store_fk', (SELECT count(*) FROM fact_sales WHERE store_key NOT IN (SELECT store_key FROM dim_store))
UNION ALL SELECT 'payments_without_fact', (SELECT count(*) FROM payment WHERE payment_id NOT IN (SELECT payment_id FROM fact_sales))
UNION ALL SELECT 'fact_amount_not_null', (SELECT count(*) FROM fact_sales WHERE sales_amount IS NULL)
"""
RENTAL_STAR_CHECKS = ("SELECT \"check\", observed, 0 AS expected, observed = 0 AS passed FROM ("
                      + RENTAL_STAR_CHECKS + ")")

REVENUE_CUBE = STAR_CTES + """
SELECT d.month, s.country, CAST(GROUPING(d.month, s.country) AS INTEGER) AS "grouping",
       sum(f.sales_amount) AS revenue
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key JOIN dim_store s ON f.store_key = s.store_key
GROUP BY CUBE (d.month, s.country)
"""

REVENUE_GROUPING_LEVELS = STAR_CTES + """,
base AS (SELECT d.month, s.country, f.sales_amount FROM fact_sales f
         JOIN dim_date d ON f.date_key = d.date_key JOIN dim_store s ON f.store_key = s.store_key)
SELECT 'total' AS level, CAST(NULL AS SMALLINT) AS month, CAST(NULL AS VARCHAR) AS country, sum(sales_amount) AS revenue FROM base
UNION ALL (SELECT 'country', NULL, country, sum(sales_amount) r FROM base GROUP BY country ORDER BY r DESC, country LIMIT 5)
UNION ALL (SELECT 'month', month, NULL, sum(sales_amount) r FROM base GROUP BY month ORDER BY r DESC, month LIMIT 5)
UNION ALL (SELECT 'month_country', month, country, sum(sales_amount) FROM base GROUP BY month, country ORDER BY month, country LIMIT 5)
"""

REVENUE_FILM_CITY_MONTH = STAR_CTES + """
SELECT m.title, c.city, d.month, sum(f.sales_amount) AS revenue
FROM fact_sales f JOIN dim_movie m ON f.movie_key = m.movie_key
JOIN dim_customer c ON f.customer_key = c.customer_key JOIN dim_date d ON f.date_key = d.date_key
GROUP BY m.title, c.city, d.month ORDER BY m.title, c.city, d.month, revenue DESC
"""

_CELLS = STAR_CTES + """,
cells AS (SELECT d.day, m.rating, c.city, sum(f.sales_amount) AS revenue
  FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key
  JOIN dim_movie m ON f.movie_key = m.movie_key JOIN dim_customer c ON f.customer_key = c.customer_key
  WHERE {where}
  GROUP BY d.day, m.rating, c.city)
"""

REVENUE_DAY_RATING_CITY = _CELLS.format(where="TRUE") + \
    "SELECT * FROM cells ORDER BY revenue DESC, day, rating, city LIMIT 20"

REVENUE_SLICE = _CELLS.format(where="m.rating = 'PG-13'") + \
    "SELECT * FROM cells ORDER BY revenue DESC, day, city LIMIT 20"

REVENUE_DICE = _CELLS.format(where="""m.rating IN ('PG-13', 'PG') AND d.day IN (1, 15, 30)
  AND c.city IN (SELECT city FROM (SELECT c2.city, sum(f2.sales_amount) AS r FROM fact_sales f2
                 JOIN dim_customer c2 ON f2.customer_key = c2.customer_key
                 GROUP BY c2.city ORDER BY r DESC, c2.city LIMIT 2))""") + \
    "SELECT * FROM cells ORDER BY revenue DESC, day, rating, city LIMIT 20"

PAYMENT_DETAILS = """
SELECT p.payment_id, f.title, a.city, CAST(month(p.payment_date) AS INTEGER) AS month, p.amount
FROM payment p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
JOIN patron c ON p.customer_id = c.customer_id JOIN address a ON c.address_id = a.address_id
ORDER BY p.payment_date, p.payment_id
"""

TOP_GROSSING_FILMS = """
SELECT f.title, sum(p.amount) AS revenue
FROM payment p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
GROUP BY f.title ORDER BY revenue DESC, f.title LIMIT 10
"""

TOP_GROSSING_CITIES = """
SELECT a.city, sum(p.amount) AS revenue
FROM payment p JOIN rental r ON p.rental_id = r.rental_id
JOIN patron c ON r.customer_id = c.customer_id JOIN address a ON c.address_id = a.address_id
GROUP BY a.city ORDER BY revenue DESC, a.city LIMIT 10
"""

REVENUE_BY_MONTH_NUMBER = """
SELECT CAST(month(payment_date) AS INTEGER) AS month, sum(amount) AS revenue
FROM payment GROUP BY 1 ORDER BY revenue DESC, month LIMIT 10
"""

TOP_DISTRICTS = """
SELECT district, count(*) AS addresses FROM address
GROUP BY district ORDER BY addresses DESC, district LIMIT 10
"""

RENTAL_DENORMALIZED = """
SELECT p.payment_id, p.payment_date, p.amount, p.rental_id, p.customer_id,
       ca.city AS customer_city, ca.country AS customer_country,
       f.film_id, f.title, f.rating, i.store_id, sa.country AS store_country
FROM payment p JOIN rental r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
JOIN patron c ON p.customer_id = c.customer_id JOIN address ca ON c.address_id = ca.address_id
JOIN rental_store s ON i.store_id = s.store_id JOIN address sa ON s.address_id = sa.address_id
"""

CALENDAR_WITH_HOLIDAYS = """
WITH span AS (SELECT min(CAST(payment_date AS DATE)) AS lo, max(CAST(payment_date AS DATE)) AS hi FROM payment),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date,
       CAST(year(date) AS SMALLINT) AS year, CAST(quarter(date) AS SMALLINT) AS quarter,
       CAST(month(date) AS SMALLINT) AS month, CAST(day(date) AS SMALLINT) AS day,
       CAST(week(date) AS SMALLINT) AS week, isodow(date) IN (6, 7) AS is_weekend,
       date IN (DATE '2022-05-30', DATE '2022-07-04', DATE '2022-09-05') AS is_holiday
FROM days
"""
