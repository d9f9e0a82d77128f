"""Load modes: conflict rules, idempotent reruns, versioned switches and resume."""

import pytest
from pyspark.sql import functions as F

from lakestar.operators.keys import surrogate_key
from lakestar.operators.loads import TableStore, insert_ignore, keyed_layout, upsert


def _albums(spark):
    # made-up albums: two by one artist, the later row older
    return spark.createDataFrame(
        [(1, "Tin Harbour", "Slow Lanterns", 1991, "Bergen"), (2, "Paper Moths", "Slow Lanterns", 1988, "Graz"),
         (3, "Nine Doors", "Vera Quill", 1991, "Turku")],
        "seq int, album string, artist string, year int, city string")


def test_keyed_table_keeps_later_row(spark):
    by_artist = upsert(None, _albums(spark), ["artist"], ["seq"])
    rows = {r.artist: r.year for r in by_artist.collect()}
    assert rows == {"Slow Lanterns": 1988, "Vera Quill": 1991}
    by_pair = upsert(None, _albums(spark), ["artist", "album"], ["seq"])
    assert by_pair.count() == 3


def test_insert_ignore_keeps_stored_rows(spark):
    stored = spark.createDataFrame([("s1", -1)], "id string, year int")
    new = spark.createDataFrame([("s1", 2000), ("s2", 2001), ("s2", 1999)], "id string, year int")
    merged = insert_ignore(stored, new, ["id"], ["year"])
    assert sorted(merged.collect()) == [("s1", -1), ("s2", 1999)]
    again = insert_ignore(merged, new, ["id"], ["year"])
    assert sorted(again.collect()) == sorted(merged.collect())


def test_upsert_replaces_with_nulls_and_keeps_ids(spark):
    stored = spark.createDataFrame([(1, "a", 5.0), (2, "b", 6.0)], "id long, k string, v double")
    new = spark.createDataFrame([(None, "a", None), (None, "c", 1.0)], "id long, k string, v double")
    merged = {r.k: r for r in upsert(stored, new, ["k"], keep=["id"]).collect()}
    assert merged["a"].v is None and merged["a"].id == 1
    assert merged["b"].v == 6.0 and merged["c"].id is None


def test_table_store_switch(spark, tmp_out):
    store = TableStore(spark, tmp_out)
    store.replace("t", spark.range(3))
    store.append("t", spark.range(2))
    assert store.read("t").count() == 5
    store.replace("t", spark.range(1))
    assert store.read("t").count() == 1


def test_slots_replace_one_partition(spark, tmp_out):
    store = TableStore(spark, tmp_out)
    for year, n in ((2015, 3), (2016, 2), (2015, 4)):
        path = store.stage("f", spark.range(n).withColumn("year", F.lit(year)))
        store.commit(slots={"f": {str(year): path}})
    counts = {r.year: r["count"] for r in store.read("f").groupBy("year").count().collect()}
    assert counts == {2015: 4, 2016: 2}


def test_surrogate_key_is_dense_and_ordered(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7 % 1000).alias("v"))
    keyed = surrogate_key(df, ["v"], name="k", start=1)
    rows = sorted((r.v, r.k) for r in keyed.collect())
    assert [k for _, k in rows] == list(range(1, 1001))


def test_keyed_layout_sorts_within_files(spark):
    df = spark.createDataFrame([(2, 1), (1, 3), (1, 2), (2, 0)], "p int, c int")
    parts = keyed_layout(df, ["p"], ["c"]).rdd.glom().collect()
    for part in parts:
        assert part == sorted(part)


def test_gzip_parts_grow_in_number_not_in_size(spark, tmp_path):
    from lakestar.plans.ssb import write_delimited_gzip
    for rows, files in ((40, 4), (1000, 10)):
        path = tmp_path / str(rows)
        write_delimited_gzip(spark.range(rows), str(path), parts=4, rows_per_part=100)
        sizes = [spark.read.csv(str(p)).count() for p in path.glob("*.gz")]
        assert len(sizes) == files and sum(sizes) == rows and max(sizes) <= 110


@pytest.mark.parametrize("parts", [1, 5])
def test_results_do_not_depend_on_partitioning(spark, parts):
    new = spark.createDataFrame([(i % 7, i) for i in range(100)], "k int, v int").repartition(parts)
    merged = upsert(None, new, ["k"], ["v"])
    assert sorted(merged.collect()) == [(k, max(v for v in range(100) if v % 7 == k)) for k in range(7)]


def test_stored_sales_use_the_stored_cashier_ids(spark, tmp_out):
    from lakestar.plans import store
    # made-up sales
    sales = spark.createDataFrame([(i, i % 5, f"cashier {i % 3}", 2020, ["a", "b"]) for i in range(30)],
                                  "transaction_id int, customer_id int, cashier string, year int, albums array<string>")
    paths = store.write_normal_forms(sales, f"{tmp_out}/sales")
    stored = {name: spark.read.parquet(path) for name, path in paths.items()}
    back = store.rejoin(stored["sale_lines"], stored["sales_3nf"], stored["cashiers"])
    assert sorted(back.collect()) == sorted(store.first_normal_form(sales).select(back.columns).collect())
