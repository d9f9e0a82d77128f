"""The play streams over made-up log files."""

from lakestar.streaming import plays
from lakestar.tables import LISTEN_LOG_SCHEMA


def test_many_small_files_share_a_batch(spark, tmp_out):
    def play(session, item, hour):
        row = dict.fromkeys(LISTEN_LOG_SCHEMA.fieldNames()) | {"ts": hour * 3_600_000, "sessionId": session, "itemInSession": item, "page": "NextSong", "level": "free"}
        return tuple(row.values())

    for i in range(6):  # each file repeats a play of the one before
        rows = [play(i, 0, i % 2), play(max(i - 1, 0), 0, max(i - 1, 0) % 2)]
        spark.createDataFrame(rows, LISTEN_LOG_SCHEMA).coalesce(1).write.parquet(f"{tmp_out}/log/part={i}")
    handle = plays.track_hourly_plays(spark, f"{tmp_out}/log", f"{tmp_out}/table", f"{tmp_out}/progress")
    assert len(handle.recentProgress) == 1
    assert sorted(r.plays for r in plays.read_hourly_plays(spark, f"{tmp_out}/table").collect()) == [3, 3]
