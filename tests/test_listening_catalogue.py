"""Spelling, companions and staging of nested log files, on made-up rows."""
from random import Random

import pytest

from lakestar.functions.spelling import plain_spelling
from lakestar.operators.loads import TableStore
from lakestar.plans.listening import catalogue


def test_plain_spelling():
    same = ["Café  del Mar", " CAFÉ DEL\tMAR ", "café del mar", "cafe del mar"]
    assert {plain_spelling(x) for x in same} == {"cafe del mar"}
    assert plain_spelling("Cafe del Mar (Live)") != "cafe del mar" and plain_spelling("İstanbul") == "istanbul"


def test_near_matches_differ_only_in_spelling(spark):
    songs = [("S1", "Niño", "Ana"), ("S2", "nino", "ANA"), ("S3", "Niño (Live)", "Ana"), ("S4", "Known", "Ana")]
    played = [("NINO", "Ana", 1), ("NINO", "Ana", 1), ("NINO", "Ana", 2), ("Known", "Ana", 3), ("Niño feat. X", "Ana", 4), (None, "Ana", 5)]
    log = spark.createDataFrame([("NextSong", 1, i, s, a) for s, a, i in played], "page string, sessionId long, itemInSession int, song string, artist string")
    feed = spark.createDataFrame([(*s, 0) for s in songs], "song_id string, title string, artist_name string, year int")
    found = {(r.song, r.song_id, r.plays) for r in catalogue.near_matches(log, feed).collect()}
    assert found == {("NINO", "S1", 2), ("NINO", "S2", 2)}
    assert {(r.master_song_id, r.releases, r.first_year) for r in catalogue.master_songs(feed).collect()} == {
        ("S1", 2, None), ("S3", 1, None), ("S4", 1, None)}


LINE = '{"page": "NextSong", "sessionId": 1, "ts": 1541106106796, "track": {"artist": "", "song": " \\"a\\"\\nb "}, "user": {"userId": "%s"}, "Auth": "x"}\n'
