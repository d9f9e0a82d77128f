"""Rentals that the store's payments don't settle cleanly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.tables import read_table

FINDINGS = ["unpaid", "repeated", "short", "other_payer", "unknown_rental"]


def payment_findings(payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """One row per rental with a finding: unpaid, paid twice, short, by another customer, or without a rental.

    Payments are added up per rental, with the smallest and largest customer that
    paid, before they meet the rentals; a full join keeps what has no other side.
    What can't be judged because one side is unknown is no finding.
    """
    paid = payment.groupBy("rental_id").agg(
        F.count("*").alias("payments"), F.sum("amount").cast("decimal(15,2)").alias("paid"),
        F.min("customer_id").alias("low"), F.max("customer_id").alias("high"))
    price = inventory.join(film.select("film_id", F.col("rental_rate").alias("due")), "film_id").select("inventory_id", "due")
    rented = rental.select("rental_id", "customer_id", "inventory_id", F.lit(True).alias("known")).join(price, "inventory_id", "left")
    other = (F.col("low") != F.col("customer_id")) | (F.col("high") != F.col("customer_id"))
    findings = [F.col("payments") == 0, F.col("payments") > 1, (F.col("payments") > 0) & (F.col("paid") < F.col("due")), other, F.col("known").isNull()]
    rows = (rented.join(paid, "rental_id", "full")
            .withColumns({"payments": F.coalesce("payments", F.lit(0)), "paid": F.coalesce("paid", F.lit(0).cast("decimal(15,2)"))})
            .select("rental_id", "customer_id", "due", "payments", "paid",
                    *[F.coalesce(found, F.lit(False)).alias(name) for name, found in zip(FINDINGS, findings)]))
    return rows.where(" or ".join(FINDINGS))


def rental_payment_audit(spark, root):
    return payment_findings(*[read_table(spark, root, name) for name in ("payment", "rental", "inventory", "film")])


RENTAL_PAYMENT_AUDIT = """
WITH p AS (SELECT rental_id, count(*) AS payments, sum(amount) AS paid FROM payment GROUP BY 1),
r AS (SELECT rental_id, customer_id, rental_rate AS due FROM rental LEFT JOIN inventory USING (inventory_id) LEFT JOIN film USING (film_id)),
a AS (
  SELECT coalesce(r.rental_id, p.rental_id) AS rental_id, r.customer_id, r.due, coalesce(payments, 0) AS payments,
         CAST(coalesce(paid, 0) AS DECIMAL(15, 2)) AS paid, p.rental_id IS NULL AS unpaid, coalesce(payments > 1, false) AS repeated,
         coalesce(paid < due, false) AS short,
         EXISTS (SELECT 1 FROM payment q WHERE q.rental_id = r.rental_id AND q.customer_id <> r.customer_id) AS other_payer,
         r.rental_id IS NULL AS unknown_rental
  FROM r FULL JOIN p ON r.rental_id = p.rental_id)
SELECT * FROM a WHERE unpaid OR repeated OR short OR other_payer OR unknown_rental
"""
