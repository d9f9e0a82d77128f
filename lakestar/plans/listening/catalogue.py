"""Songs that are the same but for their spelling: misspelt plays and repeated releases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.functions.spelling import plain
from lakestar.operators.loads import TableStore
from lakestar.plans.listening.common import PLAY_KEY, plays
from lakestar.session import run_folder
from lakestar.tables import read_table


def near_matches(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Catalogue songs meant by plays that match none exactly.

    Plays are counted per title and artist first and pairs found in the catalogue
    leave at once, so only missing pairs are spelt anew.  A missing pair gets a row
    for every catalogue song that agrees with it but for case, accents and spacing.
    """
    songs = catalogue.select("song_id", "title", "artist_name").distinct()
    played = (plays(log).where("song is not null and artist is not null").select(*PLAY_KEY, "song", "artist").distinct()
              .groupBy("song", "artist").agg(F.count("*").alias("plays")))
    exact = songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"))
    missing = played.join(exact, ["song", "artist"], "left_anti")
    spelt = ["plain_title", "plain_artist"]
    missing = missing.withColumns(dict(zip(spelt, (plain("song"), plain("artist")))))
    songs = songs.withColumns(dict(zip(spelt, (plain("title"), plain("artist_name")))))
    return missing.join(songs, spelt).select("song", "artist", "song_id", "title", "artist_name", "plays")


def master_songs(catalogue: DataFrame) -> DataFrame:
    """One row per song, however often it was released: master_song_id, releases, first_year and the key they share.

    Releases have the same title and artist name but for case, accents and spacing.
    Year 0 means unknown.
    """
    songs = catalogue.select("song_id", "title", "artist_name", "year").distinct()
    songs = songs.select("song_id", "year", plain("title").alias("plain_title"), plain("artist_name").alias("plain_artist"))
    return songs.groupBy("plain_title", "plain_artist").agg(
        F.min("song_id").alias("master_song_id"), F.count_distinct("song_id").alias("releases"),
        F.min(F.when(F.col("year") != 0, F.col("year"))).alias("first_year"))


def load_master_catalogue(store: TableStore, catalogue: DataFrame) -> DataFrame:
    """Write the master catalogue, then give each song its master."""
    masters = store.replace("master_songs", master_songs(catalogue))
    songs = catalogue.select("song_id", "title", "artist_name").distinct()
    songs = songs.select("song_id", plain("title").alias("plain_title"), plain("artist_name").alias("plain_artist"))
    return songs.join(masters, ["plain_title", "plain_artist"]).select("song_id", "master_song_id", "releases", "first_year")


def catalogue_near_matches(spark, root):
    return near_matches(read_table(spark, root, "listen_log"), read_table(spark, root, "song_feed"))


def song_master_catalogue(spark, root):
    return load_master_catalogue(TableStore(spark, run_folder(spark, "master_songs")), read_table(spark, root, "song_feed"))


# DuckDB's strip_accents drops combining marks after canonical decomposition.
_PLAIN = r"regexp_replace(trim(lower(strip_accents({})), e' \t\n\r\f\v'), '\s+', ' ', 'g')"

CATALOGUE_NEAR_MATCHES = f"""
WITH songs AS (SELECT DISTINCT song_id, title, artist_name FROM song_feed),
played AS (
  SELECT song, artist, count(DISTINCT (sessionId, itemInSession)) AS plays FROM listen_log
  WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2)
SELECT song, artist, song_id, title, artist_name, plays
FROM played JOIN songs ON {_PLAIN.format('song')} = {_PLAIN.format('title')}
                      AND {_PLAIN.format('artist')} = {_PLAIN.format('artist_name')}
WHERE NOT EXISTS (SELECT 1 FROM songs s WHERE s.title = song AND s.artist_name = artist)
"""

SONG_MASTER_CATALOGUE = f"""
WITH songs AS (
  SELECT DISTINCT song_id, year, {_PLAIN.format('title')} AS t, {_PLAIN.format('artist_name')} AS a FROM song_feed)
SELECT song_id, min(song_id) OVER same AS master_song_id, count(*) OVER same AS releases,
       min(nullif(year, 0)) OVER same AS first_year
FROM songs WINDOW same AS (PARTITION BY t, a)
"""
