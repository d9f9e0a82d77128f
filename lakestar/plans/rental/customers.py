"""What the store's customers spend: in all, at one store, and as renter or as payer.

A payment names the customer who paid; its rental names the one who rented.
The two can differ, so each report says which of them it counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.plans.rental.star import read_sources
from lakestar.tables import read_table

MONEY = "decimal(15,2)"


def spend_per_customer(payment: DataFrame, patron: DataFrame) -> DataFrame:
    """Total and number of payments of each paying customer, with the name if there is one."""
    spent = payment.groupBy("customer_id").agg(F.sum("amount").cast(MONEY).alias("spent"), F.count("*").alias("payments"))
    names = patron.select("customer_id", "first_name", "last_name")
    return spent.join(names, "customer_id", "left").select("customer_id", "first_name", "last_name", "spent", "payments")


def _rented(src: dict[str, DataFrame]) -> DataFrame:
    """Payments with film title, the store of the rented copy and both customers."""
    copies = src["inventory"].select("inventory_id", "film_id", "store_id").join(src["film"].select("film_id", "title"), "film_id")
    rentals = src["rental"].select("rental_id", "inventory_id", F.col("customer_id").alias("renter"))
    return (src["payment"].select("rental_id", F.col("customer_id").alias("payer"), "amount", "payment_date")
            .join(rentals, "rental_id").join(copies, "inventory_id"))


def big_spenders_report(src: dict[str, DataFrame], over: float = 30) -> DataFrame:
    """Customers who paid more than ``over`` at one store, and the titles they rented there.

    Payments are added up per customer and store first, so only those sums meet
    the customer and store tables.
    """
    spent = (_rented(src).groupBy(F.col("payer").alias("customer_id"), "store_id")
             .agg(F.sum("amount").cast(MONEY).alias("spent"), F.sort_array(F.collect_set("title")).alias("titles"))
             .where(F.col("spent") > over))
    places = src["address"].select("address_id", F.col("city").alias("store_city"), F.col("district").alias("store_district"))
    stores = src["rental_store"].select("store_id", "address_id").join(places, "address_id")
    people = src["patron"].select("customer_id", "first_name", "last_name", "activebool")
    return spent.join(people, "customer_id").join(stores, "store_id").select(
        "customer_id", "first_name", "last_name", "activebool", "store_id", "store_city", "store_district", "titles", "spent")


def renter_and_payer_revenue(src: dict[str, DataFrame]) -> DataFrame:
    """Revenue by title, city and month, credited to the renter's city and to the payer's.

    Each payment becomes one row per side, so both sides share one join with the
    customers and one aggregate.
    """
    sides = F.explode(F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("customer_id")) for side in ("renter", "payer")]))
    rows = _rented(src).select("title", F.month("payment_date").alias("month"), "amount", sides.alias("on")).select("title", "month", "amount", "on.*")
    homes = src["patron"].select("customer_id", "address_id").join(src["address"].select("address_id", "city"), "address_id")

    def revenue(side: str):
        return F.sum(F.when(F.col("side") == side, F.col("amount"))).cast(MONEY).alias(f"{side}_revenue")

    sums = rows.join(homes, "customer_id").groupBy("title", "city", "month").agg(revenue("renter"), revenue("payer"))
    none = F.lit(0).cast(MONEY)
    difference = (F.coalesce("renter_revenue", none) - F.coalesce("payer_revenue", none)).alias("difference")
    return sums.select("*", difference).orderBy(F.col("month").asc_nulls_last(), F.col("renter_revenue").desc_nulls_last(),
                                                F.col("title").asc_nulls_last(), F.col("city").asc_nulls_last())


def customer_spend(spark, root):
    return spend_per_customer(read_table(spark, root, "payment"), read_table(spark, root, "patron"))


def big_spenders(spark, root):
    return big_spenders_report(read_sources(spark, root))


def revenue_by_renter_and_payer(spark, root):
    return renter_and_payer_revenue(read_sources(spark, root))


CUSTOMER_SPEND = """
SELECT s.customer_id, first_name, last_name, spent, payments
FROM (SELECT customer_id, sum(amount) AS spent, count(*) AS payments FROM payment GROUP BY 1) s
LEFT JOIN patron USING (customer_id)
"""

BIG_SPENDERS = """
SELECT c.customer_id, c.first_name, c.last_name, c.activebool, s.store_id, a.city AS store_city,
       a.district AS store_district, list_sort(list(DISTINCT f.title)) AS titles, sum(p.amount) AS spent
FROM payment p JOIN rental r USING (rental_id) JOIN inventory i USING (inventory_id) JOIN film f USING (film_id)
JOIN rental_store s ON s.store_id = i.store_id JOIN address a ON a.address_id = s.address_id
JOIN patron c ON c.customer_id = p.customer_id
GROUP BY ALL HAVING sum(p.amount) > 30
"""

REVENUE_BY_RENTER_AND_PAYER = """
WITH paid AS (
  SELECT title, CAST(month(payment_date) AS INTEGER) AS month, amount, r.customer_id AS renter, p.customer_id AS payer
  FROM payment p JOIN rental r USING (rental_id) JOIN inventory USING (inventory_id) JOIN film USING (film_id)),
homes AS (SELECT customer_id, city FROM patron JOIN address USING (address_id)),
renters AS (SELECT title, city, month, sum(amount) AS revenue FROM paid JOIN homes ON customer_id = renter GROUP BY ALL),
payers AS (SELECT title, city, month, sum(amount) AS revenue FROM paid JOIN homes ON customer_id = payer GROUP BY ALL)
SELECT coalesce(r.title, p.title) AS title, coalesce(r.city, p.city) AS city, coalesce(r.month, p.month) AS month,
       r.revenue AS renter_revenue, p.revenue AS payer_revenue, coalesce(r.revenue, 0) - coalesce(p.revenue, 0) AS difference
FROM renters r FULL JOIN payers p ON r.title IS NOT DISTINCT FROM p.title AND r.city IS NOT DISTINCT FROM p.city
  AND r.month IS NOT DISTINCT FROM p.month
ORDER BY month, renter_revenue DESC NULLS LAST, title, city
"""
