"""Film-rental store: normalised tables -> sales star -> slice, dice, cube.

The store's fixed reference tables (films, languages, stores, inventory)
are small: Spark's planner broadcasts them because their file statistics
are under its broadcast threshold.  Payments, rentals, customers and
addresses grow with the business and are joined by shuffle, unless
adaptive execution measures a filtered side small enough to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestar.functions import date_key, is_weekend
from lakestar.operators.keys import unique_id
from lakestar.operators.loads import TableStore
from lakestar.operators.olap import agg_cube, top_k
from lakestar.operators import quality as Q
from lakestar.session import run_folder
from lakestar.tables import read_table

SOURCE_TABLES = ("payment", "rental", "inventory", "film", "film_language", "patron",
                 "address", "rental_store")
DEFAULT_AS_OF = dt.date(2022, 10, 1)


def read_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in SOURCE_TABLES}


# ------------------------------------------------------------ dimensions

def build_dim_date(payment: DataFrame) -> DataFrame:
    """One row per date with a payment; gaps are not filled."""
    days = payment.select(F.to_date("payment_date").alias("date")).distinct()
    return calendar_rows(days)


def calendar_rows(days: DataFrame) -> DataFrame:
    d = F.col("date")
    return days.select(
        date_key(d).alias("date_key"), d.alias("date"),
        F.year(d).cast("smallint").alias("year"), F.quarter(d).cast("smallint").alias("quarter"),
        F.month(d).cast("smallint").alias("month"), F.dayofmonth(d).cast("smallint").alias("day"),
        F.weekofyear(d).cast("smallint").alias("week"), is_weekend(d).alias("is_weekend"))


def build_dim_customer(patron: DataFrame, address: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers with their address geography flattened in; key = customer id."""
    a = address.select("address_id", "address", "address2", "district", "city", "country",
                       "postal_code", "phone")
    return patron.join(a, "address_id", "inner").select(
        F.col("customer_id").alias("customer_key"), "customer_id", "first_name", "last_name",
        "email", "address", "address2", "district", "city", "country", "postal_code", "phone",
        F.col("active").cast("int").alias("active"), "create_date",
        F.lit(as_of).alias("start_date"), F.lit(as_of).alias("end_date"))


def build_dim_movie(film: DataFrame, film_language: DataFrame) -> DataFrame:
    """Films with the names of their language (required) and original
    language (optional): one dimension joined in two roles."""
    lang = (film_language.select("language_id", F.rtrim("name").alias("name")))
    lang1 = lang.select(F.col("language_id").alias("_lid"), F.col("name").alias("language"))
    lang2 = lang.select(F.col("language_id").alias("_oid"), F.col("name").alias("original_language"))
    return (film.join(lang1, film.language_id == lang1._lid, "inner")
                .join(lang2, film.original_language_id == lang2._oid, "left")
                .select(F.col("film_id").alias("movie_key"), "film_id", "title", "description",
                        "release_year", "language", "original_language", "rental_duration",
                        "length", "rating", "special_features"))


def build_dim_store(rental_store: DataFrame, address: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stores with address geography and manager."""
    a = address.select("address_id", "address", "address2", "district", "city", "country",
                       "postal_code")
    return (rental_store).join(a, "address_id", "inner").select(
        F.col("store_id").alias("store_key"), "store_id", "address", "address2", "district",
        "city", "country", "postal_code", "manager_first_name", "manager_last_name",
        F.lit(as_of).alias("start_date"), F.lit(as_of).alias("end_date"))


def build_fact_sales(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                     dim_movie: DataFrame, dim_store: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """One row per payment whose whole key chain resolves.

    The customer is the payer's; the movie and store come from the rented
    copy.  Payments and rentals are the only large inputs: they meet in one
    shuffle join on rental id, and the copy, film and store lookups ride on
    broadcasts of the fixed tables.
    """
    inv = (inventory.select("inventory_id", "film_id", "store_id"))
    movies = (dim_movie.select(F.col("movie_key").alias("film_id")))
    stores = (dim_store.select(F.col("store_key").alias("store_id")))
    customers = dim_customer.select(F.col("customer_key").alias("customer_id"))
    p = payment.select("payment_id", "customer_id", "rental_id", "amount", "payment_date")
    r = rental.select("rental_id", "inventory_id")
    return (p.join(r, "rental_id").join(inv, "inventory_id")
             .join(movies, "film_id", "left_semi").join(stores, "store_id", "left_semi")
             .join(customers, "customer_id", "left_semi")
             .select(unique_id().alias("sales_key"), "payment_id",
                     date_key("payment_date").alias("date_key"),
                     F.col("customer_id").alias("customer_key"), F.col("film_id").alias("movie_key"),
                     F.col("store_id").alias("store_key"),
                     F.col("amount").cast("decimal(18,2)").alias("sales_amount")))


def build_star(src: dict[str, DataFrame], as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    dims = {
        "dim_date": build_dim_date(src["payment"]),
        "dim_customer": build_dim_customer(src["patron"], src["address"], as_of),
        "dim_movie": build_dim_movie(src["film"], src["film_language"]),
        "dim_store": build_dim_store(src["rental_store"], src["address"], as_of),
    }
    dims["fact_sales"] = build_fact_sales(src["payment"], src["rental"], src["inventory"],
                                          dims["dim_movie"], dims["dim_store"], dims["dim_customer"])
    return dims


STAR_TABLES = ("dim_date", "dim_customer", "dim_movie", "dim_store", "fact_sales")


def load_star(spark: SparkSession, src: dict[str, DataFrame], target: str,
              as_of=DEFAULT_AS_OF) -> TableStore:
    """Drop and recreate the star tables, load the four dimensions, then the
    fact from the stored dimensions, and fail unless every fact key resolves."""
    store = TableStore(spark, target)
    star = build_star(src, as_of)
    store.reset({n: star[n].schema for n in STAR_TABLES})
    stored = store.replace_all({n: star[n] for n in STAR_TABLES[:-1]})
    fact = build_fact_sales(src["payment"], src["rental"], src["inventory"],
                            stored["dim_movie"], stored["dim_store"], stored["dim_customer"])
    stored["fact_sales"] = store.replace("fact_sales", fact)
    Q.assert_passed(Q.combine(_fk_checks(stored)))
    return store


def _fk_checks(t: dict[str, DataFrame]) -> list[DataFrame]:
    f = t["fact_sales"]
    return [Q.check_foreign_key(f, t["dim_date"], "date_key", "date_key", "fact_date_fk", False),
            Q.check_foreign_key(f, t["dim_customer"], "customer_key", "customer_key", "fact_customer_fk", False),
            Q.check_foreign_key(f, t["dim_movie"], "movie_key", "movie_key", "fact_movie_fk", False),
            Q.check_foreign_key(f, t["dim_store"], "store_key", "store_key", "fact_store_fk", False)]


def star_checks(t: dict[str, DataFrame], payment: DataFrame) -> DataFrame:
    """Integrity report: unique dimension keys, resolvable fact keys,
    payments that did not reach the fact, and fact amounts present."""
    f = t["fact_sales"]
    reports = [Q.check_primary_key(t["dim_date"], ["date_key"], "dim_date_key"),
               Q.check_primary_key(t["dim_customer"], ["customer_key"], "dim_customer_key"),
               Q.check_primary_key(t["dim_movie"], ["movie_key"], "dim_movie_key"),
               Q.check_primary_key(t["dim_store"], ["store_key"], "dim_store_key"),
               *_fk_checks(t),
               Q.check_foreign_key(payment, f, "payment_id", "payment_id", "payments_without_fact"),
               Q._report("fact_amount_not_null", F.count_if(F.col("sales_amount").isNull()), f)]
    return Q.combine(reports)


# --------------------------------------------------------- star reports

def _sales_with(star: dict[str, DataFrame], *parts: str) -> DataFrame:
    f = star["fact_sales"]
    if "date" in parts:
        f = f.join(star["dim_date"].select("date_key", "month", "day"), "date_key")
    if "movie" in parts:
        f = f.join((star["dim_movie"].select("movie_key", "title", "rating")), "movie_key")
    if "customer" in parts:
        f = f.join(star["dim_customer"].select("customer_key", "city"), "customer_key")
    if "store" in parts:
        f = f.join((star["dim_store"].select("store_key", F.col("country"))), "store_key")
    return f


def revenue_cube_report(star: dict[str, DataFrame]) -> DataFrame:
    f = _sales_with(star, "date", "store")
    return agg_cube(f, ["month", "country"], [F.sum("sales_amount").alias("revenue")]).select(
        "month", "country", "grouping", "revenue")


def grouping_levels_report(star: dict[str, DataFrame], k: int = 5) -> DataFrame:
    """Revenue in total, by country, by month and by both, in one grouping-sets pass;
    then the first ``k`` groups of each level (a window over the small aggregate)."""
    f = _sales_with(star, "date", "store")
    agg = (f.groupingSets([[], ["country"], ["month"], ["month", "country"]], "month", "country")
            .agg(F.sum("sales_amount").alias("revenue"), F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 3, "total").when(F.col("_g") == 2, "country")
              .when(F.col("_g") == 1, "month").otherwise("month_country"))
    agg = agg.withColumn("level", level)
    first = F.when(F.col("level") == "month_country", F.lit(0)).otherwise(-F.col("revenue"))
    w = Window.partitionBy("level").orderBy(first, F.col("month").asc_nulls_first(),
                                            F.col("country").asc_nulls_first())
    return (agg.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
               .select("level", "month", "country", "revenue"))


def film_city_month_report(star: dict[str, DataFrame]) -> DataFrame:
    f = _sales_with(star, "date", "movie", "customer")
    return (f.groupBy("title", "city", "month").agg(F.sum("sales_amount").alias("revenue"))
             .orderBy(*[F.col(c).asc_nulls_last() for c in ("title", "city", "month")], F.col("revenue").desc()))


def day_rating_city_cells(star: dict[str, DataFrame]) -> DataFrame:
    f = _sales_with(star, "date", "movie", "customer")
    return f.groupBy("day", "rating", "city").agg(F.sum("sales_amount").alias("revenue"))


def top_cells(cells: DataFrame, k: int, ties=("day", "rating", "city")) -> DataFrame:
    return top_k(cells, [F.col("revenue").desc(), *[F.col(c).asc_nulls_last() for c in ties]], k).select(
        "day", "rating", "city", "revenue")


def olap_slice(star: dict[str, DataFrame], rating: str = "PG-13", k: int = 20) -> DataFrame:
    """Cells with one rating.  The filter sits below the aggregate, so only
    that rating's sales are grouped."""
    f = _sales_with(star, "date", "movie", "customer").where(F.col("rating") == rating)
    cells = f.groupBy("day", "rating", "city").agg(F.sum("sales_amount").alias("revenue"))
    return top_cells(cells, k, ("day", "city"))


def top_customer_cities(star: dict[str, DataFrame], n: int) -> DataFrame:
    f = _sales_with(star, "customer")
    tot = f.groupBy("city").agg(F.sum("sales_amount").alias("_r"))
    return top_k(tot, [F.col("_r").desc(), F.col("city").asc_nulls_last()], n).select("city")


def olap_dice(star: dict[str, DataFrame], ratings=("PG-13", "PG"), days=(1, 15, 30),
              n_cities: int = 2, k: int = 20) -> DataFrame:
    """Cells restricted to lists of ratings, days and the top cities.  The
    city list is at most ``n_cities`` rows, so its semi-join is a broadcast."""
    cities = F.broadcast(top_customer_cities(star, n_cities))
    f = (_sales_with(star, "date", "movie", "customer")
         .where(F.col("rating").isin(list(ratings)) & F.col("day").isin(list(days)))
         .join(cities, "city", "left_semi"))
    cells = f.groupBy("day", "rating", "city").agg(F.sum("sales_amount").alias("revenue"))
    return top_cells(cells, k)


# ---------------------------------------------------------- 3NF reports

def payment_rows(src: dict[str, DataFrame]) -> DataFrame:
    """Payments with film title and paying customer's city."""
    film = (src["film"].select("film_id", "title"))
    inv = (src["inventory"].select("inventory_id", "film_id"))
    cust = src["patron"].select("customer_id", "address_id").join(
        src["address"].select("address_id", "city"), "address_id")
    return (src["payment"].select("payment_id", "customer_id", "rental_id", "amount", "payment_date")
            .join(src["rental"].select("rental_id", "inventory_id"), "rental_id")
            .join(inv, "inventory_id").join(film, "film_id").join(cust, "customer_id"))


def payment_details_report(src: dict[str, DataFrame]) -> DataFrame:
    return (payment_rows(src)
            .select("payment_id", "title", "city", F.month("payment_date").alias("month"), "amount",
                    "payment_date")
            .orderBy(F.col("payment_date").asc_nulls_last(), F.col("payment_id").asc_nulls_last()).drop("payment_date"))


def film_city_month_3nf(src: dict[str, DataFrame]) -> DataFrame:
    """Revenue by film title, paying customer's city and month, straight from
    the normalised tables (the star form is ``film_city_month_report``)."""
    rows = payment_rows(src).withColumn("month", F.month("payment_date").cast("smallint"))
    return (rows.groupBy("title", "city", "month").agg(F.sum("amount").alias("revenue"))
            .orderBy(*[F.col(c).asc_nulls_last() for c in ("title", "city", "month")], F.col("revenue").desc()))


def top_grossing_films_report(src: dict[str, DataFrame], k: int = 10) -> DataFrame:
    film = (src["film"].select("film_id", "title"))
    inv = (src["inventory"].select("inventory_id", "film_id"))
    rows = (src["payment"].select("rental_id", "amount")
            .join(src["rental"].select("rental_id", "inventory_id"), "rental_id")
            .join(inv, "inventory_id").join(film, "film_id"))
    agg = rows.groupBy("title").agg(F.sum("amount").alias("revenue"))
    return top_k(agg, [F.col("revenue").desc(), F.col("title").asc_nulls_last()], k)


def top_grossing_cities_report(src: dict[str, DataFrame], k: int = 10) -> DataFrame:
    cust = src["patron"].select("customer_id", "address_id").join(
        src["address"].select("address_id", "city"), "address_id")
    rows = (src["payment"].select("rental_id", "amount")
            .join(src["rental"].select("rental_id", "customer_id"), "rental_id")
            .join(cust, "customer_id"))
    agg = rows.groupBy("city").agg(F.sum("amount").alias("revenue"))
    return top_k(agg, [F.col("revenue").desc(), F.col("city").asc_nulls_last()], k)


def revenue_by_month_number_report(payment: DataFrame, k: int = 10) -> DataFrame:
    agg = (payment.groupBy(F.month("payment_date").alias("month"))
                  .agg(F.sum("amount").alias("revenue")))
    return top_k(agg, [F.col("revenue").desc(), F.col("month").asc_nulls_last()], k)


def top_districts_report(address: DataFrame, k: int = 10) -> DataFrame:
    agg = address.groupBy("district").agg(F.count(F.lit(1)).alias("addresses"))
    return top_k(agg, [F.col("addresses").desc(), F.col("district").asc_nulls_last()], k)


def denormalize_payments(src: dict[str, DataFrame]) -> DataFrame:
    """Payments pre-joined with customer geography, film and store country."""
    film = (src["film"].select("film_id", "title", "rating"))
    inv = (src["inventory"].select("inventory_id", "film_id", "store_id"))
    addr = src["address"].select("address_id", "city", "country")
    cust = (src["patron"].select("customer_id", "address_id").join(addr, "address_id")
            .select("customer_id", F.col("city").alias("customer_city"),
                    F.col("country").alias("customer_country")))
    store = ((src["rental_store"].select("store_id", "address_id"))
             .join(addr, "address_id").select("store_id", F.col("country").alias("store_country")))
    return (src["payment"].select("payment_id", "payment_date", "amount", "rental_id", "customer_id")
            .join(src["rental"].select("rental_id", "inventory_id"), "rental_id")
            .join(inv, "inventory_id").join(film, "film_id").join(cust, "customer_id")
            .join(store, "store_id")
            .select("payment_id", "payment_date", "amount", "rental_id", "customer_id",
                    "customer_city", "customer_country", "film_id", "title", "rating",
                    "store_id", "store_country"))


def calendar_with_holiday_flags(payment: DataFrame, holidays: list[dt.date]) -> DataFrame:
    """Every date from the first to the last payment, with a holiday flag.

    The span comes from one global min/max; its dates are generated by
    ``sequence`` and the holiday list is a literal set.
    """
    span = payment.agg(F.min(F.to_date("payment_date")).alias("lo"),
                       F.max(F.to_date("payment_date")).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    hol = [F.lit(h) for h in holidays]
    return calendar_rows(days).withColumn(
        "is_holiday", F.col("date").isin(hol) if hol else F.lit(False))


# ------------------------------------------------- queries over a folder

def dim_date(spark, root):
    return build_dim_date(read_table(spark, root, "payment"))


def dim_customer(spark, root):
    return build_dim_customer(read_table(spark, root, "patron"), read_table(spark, root, "address"))


def dim_movie(spark, root):
    return build_dim_movie(read_table(spark, root, "film"), read_table(spark, root, "film_language"))


def dim_store(spark, root):
    return build_dim_store(read_table(spark, root, "rental_store"), read_table(spark, root, "address"))


def fact_sales(spark, root):
    return build_star(read_sources(spark, root))["fact_sales"]


def _stored_star(spark, root) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Load the star once into a run folder and read it back, so reports
    scan the stored star instead of rebuilding it per branch."""
    src = read_sources(spark, root)
    store = load_star(spark, src, run_folder(spark, "rental_star"))
    return src, {n: store.read(n) for n in STAR_TABLES}


def rental_star_load(spark, root):
    src = read_sources(spark, root)
    store = load_star(spark, src, run_folder(spark, "rental_star"))
    return store.counts(list(STAR_TABLES))


def rental_star_checks(spark, root):
    src, star = _stored_star(spark, root)
    return star_checks(star, src["payment"])


def revenue_cube(spark, root):
    return revenue_cube_report(build_star(read_sources(spark, root)))


def revenue_grouping_levels(spark, root):
    return grouping_levels_report(build_star(read_sources(spark, root)))


def revenue_film_city_month(spark, root):
    return film_city_month_report(build_star(read_sources(spark, root)))


def revenue_day_rating_city(spark, root):
    return top_cells(day_rating_city_cells(build_star(read_sources(spark, root))), 20)


def revenue_slice(spark, root):
    return olap_slice(build_star(read_sources(spark, root)), "PG-13", 20)


def revenue_dice(spark, root):
    return olap_dice(build_star(read_sources(spark, root)))


def payment_details(spark, root):
    return payment_details_report(read_sources(spark, root))


def top_grossing_films(spark, root):
    return top_grossing_films_report(read_sources(spark, root))


def top_grossing_cities(spark, root):
    return top_grossing_cities_report(read_sources(spark, root))


def revenue_by_month_number(spark, root):
    return revenue_by_month_number_report(read_table(spark, root, "payment"))


def top_districts(spark, root):
    return top_districts_report(read_table(spark, root, "address"))


def rental_denormalized(spark, root):
    """Write the pre-joined table as compressed Parquet and read it back."""
    path = run_folder(spark, "rental_denormalized")
    denormalize_payments(read_sources(spark, root)).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


# Holidays of the payment period: Memorial Day, Independence Day, Labor Day 2022.
HOLIDAYS_2022 = [dt.date(2022, 5, 30), dt.date(2022, 7, 4), dt.date(2022, 9, 5)]


def calendar_with_holidays(spark, root):
    return calendar_with_holiday_flags(read_table(spark, root, "payment"), HOLIDAYS_2022)
