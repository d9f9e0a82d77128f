"""Store sales: normal forms of sales with album lists, and cashier totals.

A sale holds a list of albums.  First normal form has one row per album;
second normal form splits the sale header from its lines; third normal
form moves the cashier to its own keyed table.  Rejoining the pieces gives
the first normal form back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.operators.keys import unique_id
from lakestar.operators.loads import write_parquet
from lakestar.operators.reshape import normalize_1nf, split_table


def first_normal_form(sales: DataFrame) -> DataFrame:
    """One row per sale and album position; sales without albums give none."""
    return normalize_1nf(sales, "albums", position="position", element="album").select(
        "transaction_id", F.col("position").cast("int").alias("position"), "album",
        "customer_id", "cashier", "year")


def cashier_table(sales: DataFrame) -> DataFrame:
    """Each cashier with a new id; ids can differ from one evaluation to the next."""
    cashiers = split_table(first_normal_form(sales), [], ["cashier"])
    return cashiers.select(unique_id().alias("cashier_id"), F.col("cashier").alias("cashier_name"))


def normal_forms(sales: DataFrame, cashiers: DataFrame | None = None) -> dict[str, DataFrame]:
    """The 2NF header and lines, and the 3NF cashier table and header.

    Pass the stored cashier table when the forms are written, so that all of
    them use the same ids.
    """
    one = first_normal_form(sales)
    header = split_table(one, ["transaction_id"], ["customer_id", "cashier", "year"])
    lines = one.select("transaction_id", "position", "album")
    cashiers = cashier_table(sales) if cashiers is None else cashiers
    header3 = (header.join(cashiers, header.cashier.eqNullSafe(cashiers.cashier_name))
               .select("transaction_id", "customer_id", "cashier_id", "year"))
    return {"sales_2nf": header, "sale_lines": lines, "cashiers": cashiers, "sales_3nf": header3}


def write_normal_forms(sales: DataFrame, out: str) -> dict[str, str]:
    """Store all forms, the cashiers first, so that their ids are made once."""
    paths = {name: f"{out.rstrip('/')}/{name}" for name in ("cashiers", "sales_2nf", "sale_lines", "sales_3nf")}
    write_parquet(cashier_table(sales), paths["cashiers"])
    forms = normal_forms(sales, sales.sparkSession.read.parquet(paths["cashiers"]))
    for name in ("sales_2nf", "sale_lines", "sales_3nf"):
        write_parquet(forms[name], paths[name])
    return paths


def sales_with_customer(sales_2nf: DataFrame, customers: DataFrame, amounts: DataFrame) -> DataFrame:
    """One row per sale with customer name, cashier, year and amount, for reports without joins.

    A sale whose customer is not in ``customers`` (customer_id, customer_name) keeps a null name.
    """
    return (sales_2nf.join(amounts.select("transaction_id", "amount"), "transaction_id")
            .join(customers.select("customer_id", "customer_name"), "customer_id", "left")
            .select("transaction_id", "customer_name", "cashier", "year", "amount"))


def albums_sold(prejoined: DataFrame, sale_lines: DataFrame) -> DataFrame:
    """Each album sold with its sale; the sale's whole amount repeats on each of its albums."""
    return sale_lines.join(prejoined, "transaction_id").select(
        "transaction_id", "customer_name", "cashier", "year", "album", "amount")


def rejoin(sale_lines: DataFrame, sales_3nf: DataFrame, cashiers: DataFrame) -> DataFrame:
    """Rebuild the first normal form from the 3NF tables."""
    return (sale_lines.join(sales_3nf, "transaction_id").join(cashiers, "cashier_id")
            .select("transaction_id", "position", "album", "customer_id",
                    F.col("cashier_name").alias("cashier"), "year"))


def sales_by_cashier(sales: DataFrame) -> DataFrame:
    """Total amount per cashier; null amounts add nothing."""
    return sales.groupBy("cashier").agg(F.sum("amount").alias("total"))


def transaction_details(sales_2nf: DataFrame, sale_lines: DataFrame, amounts: DataFrame) -> DataFrame:
    """Sales with cashier, album and amount: the normal-form tables joined
    back, the amount repeating on each album line of a sale."""
    return (sale_lines.join(sales_2nf, "transaction_id").join(amounts, "transaction_id")
            .select("transaction_id", "customer_id", "cashier", "year", "album", "amount"))


def big_spenders(transactions: DataFrame, customers: DataFrame, stores: DataFrame, items: DataFrame,
                 over: float = 30) -> DataFrame:
    """Customer, store, item and rewards status of purchases above an amount.

    ``transactions``: customer_id, store_id, spent; ``customers``:
    customer_id, name, rewards; ``stores``: store_id, state; ``items``:
    customer_id, item_name.
    """
    t = transactions.where(F.col("spent") > over)
    return (t.join(customers, "customer_id").join(stores, "store_id").join(items, "customer_id")
            .select("name", "store_id", "state", "item_name", "rewards"))


def customer_spend(transactions: DataFrame, customer_id) -> DataFrame:
    """One customer's total spend."""
    return (transactions.where(F.col("customer_id") == customer_id)
            .groupBy("customer_id").agg(F.sum("spent").alias("total")))
