"""Reference SQL (DuckDB dialect) for the listening queries, over views
named like the raw tables.  Tests run these next to the Spark queries."""

# userId as an integer, null when blank or not a number
_UID = ("CASE WHEN regexp_full_match(userId, '\\s*[+-]?[0-9]+\\s*') "
        "THEN TRY_CAST(trim(userId) AS INTEGER) END")
# UTC wall clock of the epoch milliseconds in ts
_WALL = "make_timestamp(ts * 1000)"
_PLAYS = ("(SELECT DISTINCT ON (sessionId, itemInSession) * FROM listen_log "
          "WHERE page = 'NextSong')")
_ARTIST = "artist IS NOT NULL AND artist <> ''"

SONGS_DIM = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_feed"

ARTISTS_DIM = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM song_feed
"""

USERS_DIM = f"""
SELECT DISTINCT {_UID} AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_log WHERE page = 'NextSong'
"""

TIME_DIM = f"""
SELECT DISTINCT {_WALL} AS start_time, CAST(hour({_WALL}) AS INTEGER) AS hour,
       CAST(day({_WALL}) AS INTEGER) AS day, CAST(week({_WALL}) AS INTEGER) AS week,
       CAST(month({_WALL}) AS INTEGER) AS month, CAST(year({_WALL}) AS INTEGER) AS year,
       CAST(dayofweek({_WALL}) AS INTEGER) AS weekday
FROM listen_log
"""

TOP_ARTISTS = f"""
SELECT artist, count(*) AS plays FROM {_PLAYS} GROUP BY artist ORDER BY plays DESC, artist LIMIT 10
"""

TOP_SONGS = f"""
SELECT song, artist, count(*) AS plays FROM {_PLAYS}
GROUP BY song, artist ORDER BY plays DESC, song, artist LIMIT 10
"""

PLAYS_BY_WEEKDAY = f"""
SELECT CAST(isodow({_WALL}) - 1 AS INTEGER) AS weekday, count(*) AS plays
FROM {_PLAYS} GROUP BY 1 ORDER BY 1
"""

MONTHLY_LISTENERS = f"""
SELECT CAST(year({_WALL}) AS INTEGER) AS year, CAST(month({_WALL}) AS INTEGER) AS month,
       count(DISTINCT {_UID}) AS listeners
FROM {_PLAYS} GROUP BY 1, 2
"""

LISTENS_PER_SESSION = f"""
WITH s AS (SELECT {_UID} AS user_id, sessionId, count(*) AS n FROM {_PLAYS}
           WHERE {_UID} IS NOT NULL GROUP BY 1, 2)
SELECT user_id, avg(n) AS avg_listens FROM s GROUP BY user_id ORDER BY avg_listens DESC, user_id
"""

# the literal form: each play paired with every session of its user
SESSION_LENGTH_BY_LEVEL = f"""
WITH p AS (SELECT {_UID} AS user_id, sessionId, level FROM {_PLAYS} WHERE {_UID} IS NOT NULL),
s AS (SELECT user_id, sessionId, count(*) AS n FROM p GROUP BY 1, 2)
SELECT p.level, avg(s.n) AS avg_listens FROM p JOIN s ON p.user_id = s.user_id GROUP BY p.level
"""

PLAY_SONG_LOOKUP = f"""
WITH c AS (SELECT title, artist_name, duration, min(song_id) AS song_id,
                  arg_min(artist_id, song_id) AS artist_id
           FROM song_feed GROUP BY title, artist_name, duration)
SELECT p.sessionId AS session_id, p.itemInSession AS item_in_session, p.artist, p.song,
       c.song_id, c.artist_id
FROM {_PLAYS} p LEFT JOIN c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
"""

CATALOGUE_MATCH_AUDIT = f"""
WITH pairs AS (SELECT song, artist, count(*) AS n FROM {_PLAYS} GROUP BY song, artist),
f AS (SELECT DISTINCT title, artist_name FROM song_feed)
SELECT count(*) AS played_pairs, count(f.title) AS matched_pairs, sum(n) AS plays,
       coalesce(sum(CASE WHEN f.title IS NOT NULL THEN n END), 0) AS matched_plays
FROM pairs LEFT JOIN f ON pairs.song = f.title AND pairs.artist = f.artist_name
"""

_SECOND = "make_timestamp((l.ts // 1000) * 1000000)"
HASHED_SONGPLAYS = f"""
SELECT md5(CAST(l.sessionId AS VARCHAR) || strftime({_SECOND}, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       {_SECOND} AS start_time, {_UID.replace('userId', 'l.userId')} AS user_id, l.level,
       s.song_id, s.artist_id, l.sessionId AS session_id, l.location, l.userAgent AS user_agent
FROM listen_log l LEFT JOIN song_feed s
  ON l.song = s.title AND l.artist = s.artist_name
 AND CAST(trunc(l.length) AS BIGINT) = CAST(trunc(s.duration) AS BIGINT)
WHERE l.page = 'NextSong'
"""

STAGED_SONGPLAYS_WITHOUT_ID = f"""
SELECT make_timestamp(l.ts * 1000) AS start_time, {_UID.replace('userId', 'l.userId')} AS user_id,
       l.level, s.song_id, s.artist_id, l.sessionId AS session_id, l.location,
       l.userAgent AS user_agent
FROM listen_log l JOIN song_feed s ON l.song = s.title AND l.artist = s.artist_name
WHERE l.page = 'NextSong'
"""

LAKE_SONGPLAYS = f"""
SELECT {_SECOND} AS start_time, l.userId AS user_id, l.level, l.sessionId AS session_id,
       l.location, l.userAgent AS user_agent, s.song_id, s.artist_id,
       CAST(year({_SECOND}) AS INTEGER) AS year, CAST(month({_SECOND}) AS INTEGER) AS month
FROM listen_log l JOIN song_feed s ON l.song = s.title AND l.artist = s.artist_name
WHERE l.page = 'NextSong'
"""

_LATEST_USERS = f"""
SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT {_UID} AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         row_number() OVER (PARTITION BY {_UID} ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS rn
  FROM listen_log WHERE page = 'NextSong' AND {_UID} IS NOT NULL AND {{where}}) WHERE rn = 1
"""
LATEST_USERS = _LATEST_USERS.format(where="TRUE")

USER_LEVEL_CHANGES = f"""
WITH s AS ({_LATEST_USERS.format(where="ts < 1633046400000")}),
n AS ({_LATEST_USERS.format(where="ts >= 1633046400000")})
SELECT coalesce(n.user_id, s.user_id) AS user_id,
       CASE WHEN n.user_id IS NOT NULL THEN n.first_name ELSE s.first_name END AS first_name,
       CASE WHEN n.user_id IS NOT NULL THEN n.last_name ELSE s.last_name END AS last_name,
       CASE WHEN n.user_id IS NOT NULL THEN n.gender ELSE s.gender END AS gender,
       CASE WHEN n.user_id IS NOT NULL THEN n.level ELSE s.level END AS level,
       (s.user_id IS NOT NULL AND n.user_id IS NOT NULL AND s.level IS DISTINCT FROM n.level) AS changed
FROM s FULL JOIN n ON s.user_id = n.user_id
"""

LISTENING_STAR_CHECKS = f"""
WITH fact AS ({HASHED_SONGPLAYS}),
users AS ({USERS_DIM}),
songs AS ({SONGS_DIM}),
artists AS ({ARTISTS_DIM}),
tm AS (SELECT DISTINCT start_time FROM fact),
r AS (
SELECT 'users_user_id_not_null' AS "check", (SELECT count(*) FROM users WHERE user_id IS NULL) AS observed
UNION ALL SELECT 'users_key', (SELECT count(*) FROM (SELECT user_id FROM users WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'songs_key', (SELECT count(*) FROM (SELECT song_id FROM songs WHERE song_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'artists_key', (SELECT count(*) FROM (SELECT artist_id FROM artists WHERE artist_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'time_key', (SELECT count(*) FROM (SELECT start_time FROM tm GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'songplays_key', (SELECT count(*) FROM (SELECT songplay_id FROM fact WHERE songplay_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'songplays_song_fk', (SELECT count(*) FROM fact WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs))
UNION ALL SELECT 'songplays_time_fk', (SELECT count(*) FROM fact WHERE start_time IS NULL OR start_time NOT IN (SELECT start_time FROM tm)))
SELECT "check", observed, 0 AS expected, observed = 0 AS passed FROM r
"""

EVENT_EXTRACT = f"""
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId,
       song, userId FROM listen_log WHERE {_ARTIST}
"""

SESSION_ITEM_TABLE = f"""
SELECT DISTINCT sessionId AS session_id, itemInSession AS item_in_session, artist,
       song AS song_title, CAST(length AS FLOAT) AS song_length
FROM listen_log WHERE {_ARTIST}
"""

USER_SESSION_TABLE = f"""
SELECT DISTINCT {_UID} AS user_id, sessionId AS session_id, itemInSession AS item_in_session,
       artist, song AS song_title, firstName AS first_name, lastName AS last_name
FROM listen_log WHERE {_ARTIST} AND {_UID} IS NOT NULL
"""

SONG_LISTENER_TABLE = f"""
SELECT song_title, user_id, first_name, last_name FROM (
  SELECT song AS song_title, {_UID} AS user_id, firstName AS first_name, lastName AS last_name,
         row_number() OVER (PARTITION BY song, {_UID} ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS rn
  FROM listen_log WHERE {_ARTIST} AND {_UID} IS NOT NULL) WHERE rn = 1
"""

SONG_AT_SESSION_ITEM = f"""
SELECT DISTINCT artist, song AS song_title, CAST(length AS FLOAT) AS song_length
FROM listen_log WHERE {_ARTIST} AND itemInSession = 4
  AND sessionId = (SELECT min(sessionId) FROM listen_log WHERE {_ARTIST} AND itemInSession = 4)
"""

SESSION_PLAYLIST = f"""
WITH r AS (SELECT * FROM listen_log WHERE {_ARTIST} AND userId = '42'),
best AS (SELECT sessionId FROM r GROUP BY sessionId
         ORDER BY count(DISTINCT itemInSession) DESC, sessionId LIMIT 1)
SELECT DISTINCT ON (itemInSession) itemInSession AS item_in_session, artist, song AS song_title,
       firstName AS first_name, lastName AS last_name
FROM r WHERE sessionId = (SELECT sessionId FROM best) ORDER BY item_in_session
"""

SONG_LISTENERS = f"""
WITH r AS (SELECT *, {_UID} AS user_id FROM listen_log WHERE {_ARTIST} AND {_UID} IS NOT NULL),
best AS (SELECT song FROM r GROUP BY song ORDER BY count(DISTINCT user_id) DESC, song LIMIT 1)
SELECT user_id, first_name, last_name FROM (
  SELECT user_id, firstName AS first_name, lastName AS last_name,
         row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS rn
  FROM r WHERE song = (SELECT song FROM best)) WHERE rn = 1 ORDER BY user_id
"""

STREAMED_PLAYS = f"""
SELECT sessionId AS session_id, itemInSession AS item_in_session, make_timestamp(ts * 1000) AS start_time,
       {_UID} AS user_id, level, artist, song, length, location, userAgent AS user_agent
FROM {_PLAYS}
"""

HOURLY_PLAYS = f"""
SELECT date_trunc('hour', {_WALL}) AS window_start, level, count(*) AS plays
FROM {_PLAYS} GROUP BY 1, 2
"""

LOG_STAGING_OCTOBER_2021 = """
SELECT ts, userId AS userid, sessionId AS sessionid, itemInSession AS iteminsession, auth, level,
       page, method, status, artist, song, length, firstName AS firstname, lastName AS lastname,
       gender, location, registration, userAgent AS useragent
FROM listen_log WHERE ts >= 1633046400000 AND ts < 1635724800000
"""

SONG_CATALOGUE_MERGE = """
WITH stored AS (SELECT DISTINCT song_id, title, artist_id, -1 AS year, duration FROM song_feed
                WHERE regexp_matches(song_id, '[0-9]$')),
fresh AS (SELECT song_id, title, artist_id, year, duration FROM (
            SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY title, duration) AS rn
            FROM song_feed) WHERE rn = 1 AND song_id NOT IN (SELECT song_id FROM stored))
SELECT * FROM stored UNION ALL SELECT * FROM fresh
"""

ALBUM_LOOKUPS = """
WITH a AS (SELECT DISTINCT title AS album_name, artist_name, CAST(year AS INTEGER) AS year FROM song_feed),
y AS (SELECT year FROM a WHERE year <> 0 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
r AS (SELECT artist_name FROM a GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
t AS (SELECT album_name FROM a GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT 'year' AS lookup, a.* FROM a WHERE year = (FROM y)
UNION ALL SELECT 'artist', a.* FROM a WHERE artist_name = (FROM r)
UNION ALL SELECT 'album', a.* FROM a WHERE album_name = (FROM t)
"""
