"""Query-shaped play tables, one per access path, and their point lookups.

Each table is unique on its full key (a repeated key keeps the later row),
grouped by its partition key and sorted by its clustering key, so a lookup
by partition key reads a narrow slice of sorted files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.operators.keys import latest_by_key
from lakestar.operators.loads import NULL_TEXT, keyed_layout, write_csv_quoted, write_parquet
from lakestar.operators.olap import top_k, union_all
from lakestar.plans.listening.common import latest_order, user_id, with_artist
from lakestar.session import run_folder
from lakestar.tables import read_table
from pyspark.sql import types as T

EXTRACT_COLUMNS = ["artist", "firstName", "gender", "itemInSession", "lastName", "length",
                   "level", "location", "sessionId", "song", "userId"]

EXTRACT_SCHEMA = T.StructType([
    T.StructField("artist", T.StringType()), T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()), T.StructField("itemInSession", T.IntegerType()),
    T.StructField("lastName", T.StringType()), T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()), T.StructField("location", T.StringType()),
    T.StructField("sessionId", T.LongType()), T.StructField("song", T.StringType()),
    T.StructField("userId", T.StringType()),
])


def event_extract(log: DataFrame, keep_time: bool = False) -> DataFrame:
    """Events naming an artist, with the eleven columns the lookup tables use."""
    cols = EXTRACT_COLUMNS + (["ts"] if keep_time else [])
    return with_artist(log).select(*cols)


def write_event_extract(log: DataFrame, path: str) -> None:
    """Write the extract as quoted CSV with a header row."""
    write_csv_quoted(event_extract(log), path)


def read_event_extract(spark, path: str) -> DataFrame:
    return (spark.read.schema(EXTRACT_SCHEMA).option("header", True).option("escape", '"')
            .option("mode", "FAILFAST").option("multiLine", True).option("nullValue", NULL_TEXT)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))


def session_item_table(extract: DataFrame) -> DataFrame:
    """Plays by (session_id, item_in_session)."""
    t = extract.select(F.col("sessionId").alias("session_id"),
                       F.col("itemInSession").alias("item_in_session"), "artist",
                       F.col("song").alias("song_title"),
                       F.col("length").cast("float").alias("song_length"), "ts")
    key = ["session_id", "item_in_session"]
    t = latest_by_key(t, key, ["ts"], ["artist", "song_title", "song_length"])
    return keyed_layout(t, ["session_id"], ["item_in_session"])


def user_session_table(extract: DataFrame) -> DataFrame:
    """Plays by (user_id, session_id, item_in_session) for numeric users."""
    t = (extract.withColumn("user_id", user_id()).where(F.col("user_id").isNotNull())
         .select("user_id", F.col("sessionId").alias("session_id"),
                 F.col("itemInSession").alias("item_in_session"), "artist",
                 F.col("song").alias("song_title"), F.col("firstName").alias("first_name"),
                 F.col("lastName").alias("last_name"), "ts"))
    key = ["user_id", "session_id", "item_in_session"]
    t = latest_by_key(t, key, ["ts"], ["artist", "song_title", "first_name", "last_name"])
    return keyed_layout(t, ["user_id", "session_id"], ["item_in_session"])


def song_listener_table(extract: DataFrame) -> DataFrame:
    """Listeners by (song_title, user_id), names from the user's latest row for the title."""
    t = (extract.withColumn("user_id", user_id()).where(F.col("user_id").isNotNull())
         .select(F.col("song").alias("song_title"), "user_id", "ts", "sessionId", "itemInSession",
                 F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name")))
    t = latest_by_key(t, ["song_title", "user_id"], latest_order(), ["first_name", "last_name"])
    return keyed_layout(t, ["song_title"], ["user_id"])


def build_lookup_tables(log: DataFrame, out: str) -> dict[str, str]:
    """Write the three play tables from one extract of the log."""
    from concurrent.futures import ThreadPoolExecutor
    ex = event_extract(log, keep_time=True)
    tables = {"session_item": session_item_table(ex), "user_session": user_session_table(ex),
              "song_listeners": song_listener_table(ex)}
    paths = {n: f"{out.rstrip('/')}/{n}" for n in tables}
    # three independent jobs over one input: submit them together
    with ThreadPoolExecutor(max_workers=3) as pool:
        for f in [pool.submit(write_parquet, df, paths[n]) for n, df in tables.items()]:
            f.result()
    return paths


def read_partition(table: DataFrame, key: dict, clustering: list) -> DataFrame:
    """Rows of one partition key, in clustering order."""
    cond = None
    for k, v in key.items():
        c = F.col(k) == v
        cond = c if cond is None else cond & c
    return table.where(cond).orderBy(*clustering)


#: The album tables: partition and clustering key of each.
ALBUM_TABLES = {"year": ("year", "artist_name"), "artist": ("artist_name", "year"), "album": ("album_name", "artist_name")}


def write_album_tables(catalog: DataFrame, out: str) -> dict[str, DataFrame]:
    """Store the catalogue's albums once for each way of asking: by year, by artist and by name."""
    albums = catalog.select(F.col("title").alias("album_name"), "artist_name", F.col("year").cast("int").alias("year")).distinct()
    stored = {}
    for name, (partition, clustering) in ALBUM_TABLES.items():
        path = f"{out.rstrip('/')}/albums_by_{name}"
        write_parquet(keyed_layout(albums, [partition], [clustering]), path)
        stored[name] = catalog.sparkSession.read.parquet(path)
    return stored


def busiest_key(table: DataFrame, column: str):
    """The value of ``column`` on most rows, the smallest of equals; null if there are no rows."""
    known = table.where(F.col(column).isNotNull())
    first = top_k(known.groupBy(column).count(), [F.desc("count"), F.asc(column)], 1).first()
    return None if first is None else first[0]


def busiest_albums(tables: dict[str, DataFrame]) -> DataFrame:
    """Albums of the year, the artist and the name that have most; year 0 stands for unknown."""
    found = []
    for name, (partition, clustering) in ALBUM_TABLES.items():
        table = tables[name]
        key = busiest_key(table.where("year != 0") if name == "year" else table, partition)
        found.append(read_partition(table, {partition: F.lit(key)}, [clustering]).select(F.lit(name).alias("lookup"), "album_name", "artist_name", "year"))
    return union_all(found)


# -------------------------------------------------------- point lookups

def song_at_position(log: DataFrame, item: int = 4) -> DataFrame:
    """The song at position ``item`` of the first session that has one."""
    rows = with_artist(log).where(F.col("itemInSession") == item)
    first = rows.select(F.min("sessionId")).scalar()
    return (rows.where(F.col("sessionId") == first)
            .select("artist", F.col("song").alias("song_title"),
                    F.col("length").cast("float").alias("song_length")).distinct())


def user_session_playlist(log: DataFrame, user: str = "42") -> DataFrame:
    """The user's longest session (fewest id on ties) as a playlist."""
    rows = with_artist(log).where(F.col("userId") == user)
    per = rows.groupBy("sessionId").agg(F.count_distinct("itemInSession").alias("n"))
    best = top_k(per, [F.col("n").desc(), F.col("sessionId").asc_nulls_last()], 1).select("sessionId")
    return (rows.join(F.broadcast(best), "sessionId", "left_semi")
            .dropDuplicates(["itemInSession"])
            .select(F.col("itemInSession").alias("item_in_session"), "artist",
                    F.col("song").alias("song_title"), F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"))
            .orderBy(F.col("item_in_session").asc_nulls_last()))


def title_listeners(log: DataFrame) -> DataFrame:
    """Listeners of the song title with the most distinct users."""
    rows = with_artist(log).withColumn("user_id", user_id()).where(F.col("user_id").isNotNull())
    per = rows.groupBy("song").agg(F.count_distinct("user_id").alias("n"))
    best = top_k(per, [F.col("n").desc(), F.col("song").asc_nulls_last()], 1).select("song")
    t = rows.join(F.broadcast(best), "song", "left_semi").select(
        "user_id", "ts", "sessionId", "itemInSession", F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"))
    return latest_by_key(t, ["user_id"], latest_order(), ["first_name", "last_name"]).orderBy(F.col("user_id").asc_nulls_last())


# ------------------------------------------------- queries over a folder

def _log(spark, root):
    return read_table(spark, root, "listen_log")


def event_extract_csv(spark, root):
    """Write the quoted CSV extract and read it back."""
    path = run_folder(spark, "event_extract")
    write_event_extract(_log(spark, root), path)
    return read_event_extract(spark, path)


def session_lookup_tables(spark, root):
    paths = build_lookup_tables(_log(spark, root), run_folder(spark, "lookup_tables"))
    return spark.read.parquet(paths["session_item"])


def user_session_plays_table(spark, root):
    path = run_folder(spark, "user_session")
    write_parquet(user_session_table(event_extract(_log(spark, root), keep_time=True)), path)
    return spark.read.parquet(path)


def listeners_by_song_table(spark, root):
    path = run_folder(spark, "song_listeners")
    write_parquet(song_listener_table(event_extract(_log(spark, root), keep_time=True)), path)
    return spark.read.parquet(path)


def song_at_session_item(spark, root):
    return song_at_position(_log(spark, root), 4)


def session_playlist(spark, root):
    return user_session_playlist(_log(spark, root), "42")


def song_listeners(spark, root):
    return title_listeners(_log(spark, root))


def album_lookups(spark, root):
    return busiest_albums(write_album_tables(read_table(spark, root, "song_feed"), run_folder(spark, "albums")))
