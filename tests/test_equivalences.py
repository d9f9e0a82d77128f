"""One answer computed two ways must agree."""

from pyspark.sql import functions as F

from lakestar.operators.reshape import unpivot
from lakestar.plans.rental import star as rental
from tests.conftest import data_dir


def test_cube_equals_union_of_grouping_levels(spark):
    star = rental.build_star(rental.read_sources(spark, data_dir()))
    cube = rental.revenue_cube_report(star)
    f = rental._sales_with(star, "date", "store")
    parts = [f.groupBy("month", "country").agg(F.sum("sales_amount").alias("revenue")),
             f.groupBy("month").agg(F.sum("sales_amount").alias("revenue")).withColumn("country", F.lit(None)),
             f.groupBy("country").agg(F.sum("sales_amount").alias("revenue")).withColumn("month", F.lit(None)),
             f.agg(F.sum("sales_amount").alias("revenue")).withColumn("month", F.lit(None))
             .withColumn("country", F.lit(None))]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    def key(r):
        return (str(r.month), str(r.country), r.revenue)
    assert sorted(cube.select("month", "country", "revenue").collect(), key=key) == \
        sorted(union.select("month", "country", "revenue").collect(), key=key)


def test_normal_forms_rejoin_to_first_normal_form(spark):
    from lakestar.plans import store
    # three made-up sales holding 2, 1 and 2 albums; cashiers Ines, Ines, Otto
    sales = spark.createDataFrame(
        [(1, 1, "Ines", 2011, ["Tin Harbour", "Paper Moths"]), (2, 2, "Ines", 2011, ["Nine Doors"]),
         (3, 3, "Otto", 2011, ["Salt Road", "Low Sun"])],
        "transaction_id int, customer_id int, cashier string, year int, albums array<string>")
    forms = store.normal_forms(sales)
    assert forms["sales_2nf"].count() == 3 and forms["sale_lines"].count() == 5
    assert forms["cashiers"].count() == 2
    back = store.rejoin(forms["sale_lines"], forms["sales_3nf"], forms["cashiers"])
    assert sorted(back.collect()) == sorted(store.first_normal_form(sales).collect())
    totals = {r.cashier: r.total for r in store.sales_by_cashier(
        spark.createDataFrame([("Ines", 12.5), ("Ines", 8.0), ("Otto", 31.0)], "cashier string, amount double")
    ).collect()}
    assert totals == {"Ines": 20.5, "Otto": 31.0}


def test_star_and_normalised_forms_agree(spark):
    src = rental.read_sources(spark, data_dir())
    star = rental.film_city_month_report(rental.build_star(src))
    flat = rental.film_city_month_3nf(src)
    # the star keeps payments whose chain resolves; the normalised form does too
    a = sorted((r.title, r.city, r.month, float(r.revenue)) for r in star.collect())
    b = sorted((r.title, r.city, r.month, float(r.revenue)) for r in flat.collect())
    assert a == b


def test_store_star_reports(spark):
    from lakestar.plans import store
    # made-up store star: two customers at store 1 in TX
    tx = spark.createDataFrame([(1, 1, 11.75), (2, 1, 64.40)], "customer_id int, store_id int, spent double")
    customers = spark.createDataFrame([(1, "Runa", True), (2, "Mael", False)],
                                      "customer_id int, name string, rewards boolean")
    stores = spark.createDataFrame([(1, "TX")], "store_id int, state string")
    items = spark.createDataFrame([(1, "Tin Harbour"), (2, "Nine Doors")], "customer_id int, item_name string")
    assert [tuple(r) for r in store.big_spenders(tx, customers, stores, items).collect()] == \
        [("Mael", 1, "TX", "Nine Doors", False)]
    assert store.customer_spend(tx, 2).first().total == 64.40
