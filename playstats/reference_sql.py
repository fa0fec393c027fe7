"""Reference SQL (DuckDB) for the core queries, over the landed tables as views.

An independent formulation with DuckDB's JSON functions, used by the tests to
cross-check the Spark plans. Timestamps are computed as naive UTC values.
"""

from __future__ import annotations

# Items of every distinct, well-formed response, typed, with the reason a
# play build would reject them (NULL when accepted).
FEED_ITEMS_CTE = r"""
src AS (
    SELECT DISTINCT id, listener_id, timezone('UTC', collected_at) AS collected_at, payload
    FROM feed_snapshots
    WHERE json_valid(payload)
),
arr AS (
    SELECT id, listener_id, collected_at, CAST(json_extract(payload, '$.items') AS JSON[]) AS items
    FROM src
    WHERE json_type(payload, '$.items') = 'ARRAY'
),
raw_items AS (
    SELECT id AS snapshot_id, listener_id, collected_at,
           CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position,
           unnest(items) AS item
    FROM arr
),
fields AS (
    SELECT *,
           json_extract_string(item, '$.played_at') AS played_at_text,
           json_extract_string(item, '$.track.duration_ms') AS duration_text,
           json_extract_string(item, '$.track.explicit') AS explicit_text,
           CAST(json_extract(item, '$.track.artists') AS JSON[]) AS artists,
           list_filter(CAST(json_extract(item, '$.track.album.images') AS JSON[]),
                       lambda im: json_type(im) = 'OBJECT') AS images
    FROM raw_items
),
typed AS (
    SELECT snapshot_id, listener_id, collected_at, position, played_at_text,
           CASE WHEN regexp_full_match(played_at_text,
                    '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
                THEN timezone('UTC', TRY_CAST(played_at_text AS TIMESTAMPTZ)) END AS played_at,
           json_extract_string(item, '$.track.id') AS track_id,
           json_extract_string(item, '$.track.name') AS track_name,
           CASE WHEN len(list_filter(artists, lambda a: json_extract_string(a, '$.name') IS NOT NULL)) > 0
                THEN array_to_string(list_sort(list_transform(
                         list_filter(artists, lambda a: json_extract_string(a, '$.name') IS NOT NULL),
                         lambda a: json_extract_string(a, '$.name'))), ', ') END AS artist_names,
           json_extract_string(item, '$.track.album.name') AS album_name,
           list_sort(list_transform(images, lambda im, i: {
               'missing': TRY_CAST(json_extract_string(im, '$.height') AS BIGINT) IS NULL,
               'neg': -coalesce(TRY_CAST(json_extract_string(im, '$.height') AS BIGINT), 0),
               'pos': i,
               'url': json_extract_string(im, '$.url')}))[1].url AS album_cover_url,
           CASE WHEN regexp_full_match(duration_text, '-?\d+')
                THEN TRY_CAST(duration_text AS INTEGER) END AS duration_ms,
           CASE explicit_text WHEN 'true' THEN true WHEN 'false' THEN false END AS explicit,
           json_extract_string(item, '$.context.uri') AS context_uri,
           duration_text
    FROM fields
),
checked AS (
    SELECT *,
           CASE WHEN played_at_text IS NULL THEN 'missing_played_at'
                WHEN played_at IS NULL THEN 'bad_played_at'
                WHEN duration_text <> '' AND NOT regexp_full_match(duration_text, '-?\d+')
                    THEN 'bad_duration' END AS reason
    FROM typed
)"""

PLAYS_CTE = FEED_ITEMS_CTE + r""",
ranked_candidates AS (
    SELECT *, row_number() OVER (PARTITION BY listener_id, played_at
                                 ORDER BY collected_at DESC, snapshot_id DESC, position) AS rn
    FROM checked
    WHERE reason IS NULL
),
plays AS (
    SELECT listener_id, played_at, track_id, track_name, artist_names, album_name,
           album_cover_url, duration_ms, explicit, context_uri, collected_at AS ingested_at
    FROM ranked_candidates
    WHERE rn = 1
)"""

PLAY_HISTORY_BUILD = "WITH " + PLAYS_CTE + "\nSELECT * FROM plays"

REJECTED_FEED_ITEMS = ("WITH " + FEED_ITEMS_CTE + "\nSELECT snapshot_id, listener_id, position, "
                       "reason, played_at_text FROM checked WHERE reason IS NOT NULL")

FEED_ITEMS = ("WITH " + FEED_ITEMS_CTE + "\nSELECT snapshot_id, listener_id, collected_at, position, "
              "played_at_text, track_id, context_uri FROM checked")

SNAPSHOT_PARSE_STATUS = r"""
WITH d AS (SELECT DISTINCT * FROM feed_snapshots)
SELECT id, listener_id, timezone('UTC', collected_at) AS collected_at,
       CASE WHEN NOT json_valid(payload) THEN 'invalid'
            WHEN json_type(payload, '$.items') IS DISTINCT FROM 'ARRAY' THEN 'error'
            WHEN json_array_length(payload, '$.items') = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       CASE WHEN json_valid(payload) AND json_type(payload, '$.items') = 'ARRAY'
            THEN CAST(json_array_length(payload, '$.items') AS INTEGER) END AS item_count,
       CAST(floor((epoch_us(landed_at) - epoch_us(collected_at)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM d"""

LATEST_CURSOR = r"""
WITH cand AS (
    SELECT listener_id, collected_at, id, json_extract_string(payload, '$.cursors.after') AS after_text
    FROM feed_snapshots
    WHERE json_valid(payload) AND json_extract_string(payload, '$.cursors.after') IS NOT NULL
), chosen AS (
    SELECT listener_id, arg_max(after_text, (collected_at, id)) AS after_text FROM cand GROUP BY 1
)
SELECT l.listener_id,
       CASE WHEN regexp_full_match(c.after_text, '-?\d+') THEN TRY_CAST(c.after_text AS BIGINT) END AS after_ms
FROM (SELECT DISTINCT listener_id FROM feed_snapshots) l LEFT JOIN chosen c USING (listener_id)"""

DAILY_LISTENING_TOTALS = "WITH " + PLAYS_CTE + r"""
SELECT listener_id, CAST(played_at AS DATE) AS play_date, count(*) AS play_count,
       count(DISTINCT track_id) AS distinct_track_count,
       sum(duration_ms) / 60000.0::DOUBLE AS total_minutes,
       sum(duration_ms) / 3600000.0::DOUBLE AS total_hours,
       sum(duration_ms) / 86400000.0::DOUBLE AS total_days,
       CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms
FROM plays GROUP BY 1, 2"""

# Trailing windows as a value list joined by range (the direct formulation).
WINDOWS_CTE = r"""
windows(window_key, window_label, days) AS (
    VALUES ('7d', 'Past 7 days', 7), ('30d', 'Past 30 days', 30), ('90d', 'Past 90 days', 90),
           ('180d', 'Past 180 days', 180), ('365d', 'Past 365 days', 365),
           ('all_time', 'All time', NULL)
)"""

LISTENING_TOTALS_WINDOWS = "WITH " + PLAYS_CTE + "," + WINDOWS_CTE + r""",
anchors AS (SELECT listener_id, max(played_at) AS anchor FROM plays GROUP BY 1),
tagged AS (
    SELECT p.*, w.window_key, w.window_label,
           CASE WHEN coalesce(p.artist_names, '') <> ''
                THEN trim(split_part(p.artist_names, ',', 1), ' ') END AS primary_artist
    FROM plays p JOIN anchors a USING (listener_id)
    JOIN windows w ON w.days IS NULL OR p.played_at >= a.anchor - to_days(w.days)
)
SELECT listener_id, window_key, window_label, count(*) AS play_count,
       count(DISTINCT track_id) AS distinct_track_count,
       count(DISTINCT primary_artist) AS distinct_artist_count,
       sum(duration_ms) / 60000.0::DOUBLE AS total_minutes,
       sum(duration_ms) / 3600000.0::DOUBLE AS total_hours,
       sum(duration_ms) / 86400000.0::DOUBLE AS total_days,
       min(played_at) AS first_played_at, max(played_at) AS last_played_at
FROM tagged GROUP BY 1, 2, 3"""

# DuckDB sorts NULL last in both directions, so "descending, NULL first" is explicit.
TOP_TRACKS_ROLLING = "WITH " + PLAYS_CTE + "," + WINDOWS_CTE + r""",
base AS (SELECT * FROM plays WHERE track_id IS NOT NULL),
anchors AS (SELECT listener_id, max(played_at) AS anchor FROM base GROUP BY 1),
tagged AS (
    SELECT p.*, w.window_key, w.window_label
    FROM base p JOIN anchors a USING (listener_id)
    JOIN windows w ON w.days IS NULL OR p.played_at >= a.anchor - to_days(w.days)
),
agg AS (
    SELECT listener_id, window_key, window_label, track_id, track_name, count(*) AS play_count,
           CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms, max(played_at) AS last_played_at
    FROM tagged GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY listener_id, window_key
        ORDER BY play_count DESC, total_duration_ms DESC NULLS FIRST, track_name ASC NULLS LAST,
                 track_id ASC) AS rank
    FROM agg
),
meta AS (
    SELECT listener_id, track_id,
           arg_max({'a': artist_names, 'c': album_cover_url}, played_at) AS latest
    FROM base GROUP BY 1, 2
)
SELECT r.listener_id, window_key, window_label, r.track_id, track_name, m.latest.a AS artist_names,
       m.latest.c AS album_cover_url, play_count, total_duration_ms / 60000.0::DOUBLE AS total_minutes,
       total_duration_ms / 3600000.0::DOUBLE AS total_hours,
       total_duration_ms / 86400000.0::DOUBLE AS total_days, last_played_at, rank
FROM ranked r JOIN meta m USING (listener_id, track_id)
WHERE rank <= 50"""

TOP_ARTISTS_ROLLING = "WITH " + PLAYS_CTE + "," + WINDOWS_CTE + r""",
base AS (
    SELECT *, trim(split_part(artist_names, ',', 1), ' ') AS artist
    FROM plays WHERE coalesce(artist_names, '') <> ''
),
anchors AS (SELECT listener_id, max(played_at) AS anchor FROM base GROUP BY 1),
tagged AS (
    SELECT p.*, w.window_key, w.window_label
    FROM base p JOIN anchors a USING (listener_id)
    JOIN windows w ON w.days IS NULL OR p.played_at >= a.anchor - to_days(w.days)
),
agg AS (
    SELECT listener_id, window_key, window_label, artist, count(*) AS play_count,
           CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms, max(played_at) AS last_played_at
    FROM tagged GROUP BY ALL
),
joined AS (
    SELECT g.*, d.artist_id, d.image_url
    FROM agg g LEFT JOIN artists d ON trim(d.artist_name, ' ') = g.artist
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY listener_id, window_key
        ORDER BY play_count DESC, total_duration_ms DESC NULLS FIRST, artist ASC,
                 artist_id ASC NULLS LAST) AS rank
    FROM joined
)
SELECT listener_id, window_key, window_label, artist AS artist_names, image_url, play_count,
       total_duration_ms / 60000.0::DOUBLE AS total_minutes,
       total_duration_ms / 3600000.0::DOUBLE AS total_hours,
       total_duration_ms / 86400000.0::DOUBLE AS total_days, last_played_at, rank
FROM ranked WHERE rank <= 50"""

TOP_GENRES_CALENDAR = "WITH " + PLAYS_CTE + r""",
base AS (
    SELECT *, trim(split_part(artist_names, ',', 1), ' ') AS artist
    FROM plays WHERE coalesce(artist_names, '') <> ''
),
gp AS (
    SELECT b.listener_id, b.played_at, b.duration_ms, d.genres[1] AS genre
    FROM base b JOIN artists d ON trim(d.artist_name, ' ') = b.artist
    WHERE len(d.genres) > 0
),
periods AS (
    SELECT listener_id, 'month' AS period_type, date_trunc('month', played_at) AS period_start,
           strftime(played_at, '%Y-%m') AS period_label, genre, duration_ms, played_at FROM gp
    UNION ALL
    SELECT listener_id, 'year', date_trunc('year', played_at), strftime(played_at, '%Y'),
           genre, duration_ms, played_at FROM gp
),
agg AS (
    SELECT listener_id, period_type, period_start, period_label, genre, count(*) AS play_count,
           CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms, max(played_at) AS last_played_at
    FROM periods GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY listener_id, period_type, period_start
        ORDER BY play_count DESC, total_duration_ms DESC NULLS FIRST, genre ASC) AS rank
    FROM agg
)
SELECT listener_id, period_type, CAST(period_start AS TIMESTAMP) AS period_start, period_label,
       genre, play_count, total_duration_ms / 60000.0::DOUBLE AS total_minutes,
       total_duration_ms / 3600000.0::DOUBLE AS total_hours,
       total_duration_ms / 86400000.0::DOUBLE AS total_days, last_played_at, rank
FROM ranked WHERE rank <= 50"""

GLOBAL_DAILY_TOTALS = "WITH " + PLAYS_CTE + r"""
SELECT CAST(played_at AS DATE) AS play_date, count(*) AS play_count,
       count(DISTINCT listener_id) AS active_listeners, count(DISTINCT track_id) AS distinct_track_count,
       CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms,
       sum(duration_ms) / 60000.0::DOUBLE AS total_minutes
FROM plays GROUP BY 1"""


PRIMARY_CTE = r"""
primary_plays AS (
    SELECT *, trim(split_part(artist_names, ',', 1), ' ') AS artist_name
    FROM plays WHERE coalesce(artist_names, '') <> ''
)"""

RECENT_TRACKS = "WITH " + PLAYS_CTE + r"""
SELECT *, date_trunc('day', played_at) AS played_at_date, duration_ms / 60000.0::DOUBLE AS duration_minutes
FROM (SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY played_at DESC) AS rn FROM plays)
WHERE rn <= 50"""

TRACK_PLAY_MEASURES = "WITH " + PLAYS_CTE + r"""
SELECT listener_id, track_id, track_name, count(*) AS play_count,
       CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms,
       sum(duration_ms) / 60000.0::DOUBLE AS total_minutes,
       sum(duration_ms) / 3600000.0::DOUBLE AS total_hours,
       sum(duration_ms) / 86400000.0::DOUBLE AS total_days, max(played_at) AS last_played_at
FROM plays WHERE track_id IS NOT NULL GROUP BY ALL"""

RANK_TOP_N = "WITH " + PLAYS_CTE + r""",
m AS (
    SELECT listener_id, track_id, track_name, count(*) AS play_count,
           CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms
    FROM plays WHERE track_id IS NOT NULL GROUP BY ALL
)
SELECT * FROM (
    SELECT listener_id, row_number() OVER (PARTITION BY listener_id ORDER BY play_count DESC,
               total_duration_ms DESC NULLS FIRST, track_name ASC NULLS LAST, track_id) AS rank,
           track_id, track_name, play_count, total_duration_ms
    FROM m) WHERE rank <= 10"""

LATEST_TRACK_METADATA = "WITH " + PLAYS_CTE + r"""
SELECT listener_id, track_id, l.n AS track_name, l.a AS artist_names, l.c AS album_cover_url,
       l.p AS last_played_at
FROM (SELECT listener_id, track_id,
             arg_max({'n': track_name, 'a': artist_names, 'c': album_cover_url, 'p': played_at}, played_at) AS l
      FROM plays WHERE track_id IS NOT NULL GROUP BY 1, 2)"""

PRIMARY_ARTIST_PLAYS = "WITH " + PLAYS_CTE + "," + PRIMARY_CTE + r"""
SELECT listener_id, played_at, artist_name, duration_ms FROM primary_plays"""

PRIMARY_GENRE_PLAYS = "WITH " + PLAYS_CTE + "," + PRIMARY_CTE + r"""
SELECT p.listener_id, p.played_at, d.artist_id, d.genres[1] AS genre, p.duration_ms
FROM primary_plays p JOIN artists d ON trim(d.artist_name, ' ') = p.artist_name
WHERE len(d.genres) > 0"""

TRAILING_WINDOW_PLAYS = "WITH " + PLAYS_CTE + "," + WINDOWS_CTE + r""",
anchors AS (SELECT listener_id, max(played_at) AS anchor FROM plays GROUP BY 1)
SELECT p.listener_id, p.played_at, w.window_key, w.window_label
FROM plays p JOIN anchors a USING (listener_id)
JOIN windows w ON w.days IS NULL OR p.played_at >= a.anchor - to_days(w.days)"""

CALENDAR_PERIOD_PLAYS = "WITH " + PLAYS_CTE + r"""
SELECT listener_id, played_at, 'month' AS period_type, date_trunc('month', played_at) AS period_start,
       strftime(played_at, '%Y-%m') AS period_label FROM plays
UNION ALL
SELECT listener_id, played_at, 'year', date_trunc('year', played_at), strftime(played_at, '%Y') FROM plays"""

TOP_TRACKS_CALENDAR = "WITH " + PLAYS_CTE + r""",
base AS (SELECT * FROM plays WHERE track_id IS NOT NULL),
periods AS (
    SELECT *, 'month' AS period_type, date_trunc('month', played_at) AS period_start,
           strftime(played_at, '%Y-%m') AS period_label FROM base
    UNION ALL
    SELECT *, 'year', date_trunc('year', played_at), strftime(played_at, '%Y') FROM base
),
agg AS (
    SELECT listener_id, period_type, period_start, period_label, track_id, track_name,
           count(*) AS play_count, CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms,
           max(played_at) AS last_played_at
    FROM periods GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY listener_id, period_type, period_start
        ORDER BY play_count DESC, total_duration_ms DESC NULLS FIRST, track_name ASC NULLS LAST,
                 track_id) AS rank
    FROM agg
),
meta AS (
    SELECT listener_id, track_id, arg_max({'a': artist_names, 'c': album_cover_url}, played_at) AS l
    FROM base GROUP BY 1, 2
)
SELECT r.listener_id, period_type, CAST(period_start AS TIMESTAMP) AS period_start, period_label,
       r.track_id, track_name, m.l.a AS artist_names, m.l.c AS album_cover_url, play_count,
       total_duration_ms / 60000.0::DOUBLE AS total_minutes,
       total_duration_ms / 3600000.0::DOUBLE AS total_hours,
       total_duration_ms / 86400000.0::DOUBLE AS total_days, last_played_at, rank
FROM ranked r JOIN meta m USING (listener_id, track_id) WHERE rank <= 50"""

TOP_ARTISTS_CALENDAR = "WITH " + PLAYS_CTE + "," + PRIMARY_CTE + r""",
periods AS (
    SELECT *, 'month' AS period_type, date_trunc('month', played_at) AS period_start,
           strftime(played_at, '%Y-%m') AS period_label FROM primary_plays
    UNION ALL
    SELECT *, 'year', date_trunc('year', played_at), strftime(played_at, '%Y') FROM primary_plays
),
agg AS (
    SELECT listener_id, period_type, period_start, period_label, artist_name, count(*) AS play_count,
           CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms, max(played_at) AS last_played_at
    FROM periods GROUP BY ALL
),
joined AS (
    SELECT g.*, d.artist_id, d.image_url FROM agg g
    LEFT JOIN artists d ON trim(d.artist_name, ' ') = g.artist_name
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY listener_id, period_type, period_start
        ORDER BY play_count DESC, total_duration_ms DESC NULLS FIRST, artist_name,
                 artist_id ASC NULLS LAST) AS rank
    FROM joined
)
SELECT listener_id, period_type, CAST(period_start AS TIMESTAMP) AS period_start, period_label,
       artist_name AS artist_names, image_url, play_count,
       total_duration_ms / 60000.0::DOUBLE AS total_minutes,
       total_duration_ms / 3600000.0::DOUBLE AS total_hours,
       total_duration_ms / 86400000.0::DOUBLE AS total_days, last_played_at, rank
FROM ranked WHERE rank <= 50"""

TOP_GENRES_ROLLING = "WITH " + PLAYS_CTE + "," + PRIMARY_CTE + "," + WINDOWS_CTE + r""",
anchors AS (SELECT listener_id, max(played_at) AS anchor FROM primary_plays GROUP BY 1),
gp AS (
    SELECT p.*, d.genres[1] AS genre FROM primary_plays p
    JOIN artists d ON trim(d.artist_name, ' ') = p.artist_name WHERE len(d.genres) > 0
),
tagged AS (
    SELECT g.*, w.window_key, w.window_label FROM gp g JOIN anchors a USING (listener_id)
    JOIN windows w ON w.days IS NULL OR g.played_at >= a.anchor - to_days(w.days)
),
agg AS (
    SELECT listener_id, window_key, window_label, genre, count(*) AS play_count,
           CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms, max(played_at) AS last_played_at
    FROM tagged GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY listener_id, window_key
        ORDER BY play_count DESC, total_duration_ms DESC NULLS FIRST, genre) AS rank FROM agg
)
SELECT listener_id, window_key, window_label, genre, play_count,
       total_duration_ms / 60000.0::DOUBLE AS total_minutes,
       total_duration_ms / 3600000.0::DOUBLE AS total_hours,
       total_duration_ms / 86400000.0::DOUBLE AS total_days, last_played_at, rank
FROM ranked WHERE rank <= 50"""

GLOBAL_TOP_TRACKS_CALENDAR = "WITH " + PLAYS_CTE + r""",
base AS (SELECT * FROM plays WHERE track_id IS NOT NULL),
periods AS (
    SELECT *, 'month' AS period_type, date_trunc('month', played_at) AS period_start,
           strftime(played_at, '%Y-%m') AS period_label FROM base
    UNION ALL
    SELECT *, 'year', date_trunc('year', played_at), strftime(played_at, '%Y') FROM base
),
agg AS (
    SELECT period_type, period_start, period_label, track_id, track_name, count(*) AS play_count,
           count(DISTINCT listener_id) AS listeners,
           CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms, max(played_at) AS last_played_at
    FROM periods GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY period_type, period_start
        ORDER BY play_count DESC, total_duration_ms DESC NULLS FIRST, track_name ASC NULLS LAST,
                 track_id) AS rank FROM agg
),
meta AS (
    SELECT track_id, arg_max({'a': artist_names}, (played_at, -listener_id)) AS l FROM base GROUP BY 1
)
SELECT period_type, CAST(period_start AS TIMESTAMP) AS period_start, period_label, rank,
       r.track_id, track_name, m.l.a AS artist_names, play_count, listeners,
       total_duration_ms / 60000.0::DOUBLE AS total_minutes,
       total_duration_ms / 3600000.0::DOUBLE AS total_hours,
       total_duration_ms / 86400000.0::DOUBLE AS total_days, last_played_at
FROM ranked r JOIN meta m USING (track_id) WHERE rank <= 50"""

GLOBAL_TOP_ARTISTS_ROLLING = "WITH " + PLAYS_CTE + "," + PRIMARY_CTE + "," + WINDOWS_CTE + r""",
anchor AS (SELECT max(played_at) AS anchor FROM primary_plays),
tagged AS (
    SELECT p.*, w.window_key, w.window_label FROM primary_plays p CROSS JOIN anchor a
    JOIN windows w ON w.days IS NULL OR p.played_at >= a.anchor - to_days(w.days)
),
agg AS (
    SELECT window_key, window_label, artist_name, count(*) AS play_count,
           count(DISTINCT listener_id) AS listeners,
           CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms, max(played_at) AS last_played_at
    FROM tagged GROUP BY ALL
),
joined AS (
    SELECT g.*, d.artist_id, d.image_url FROM agg g
    LEFT JOIN artists d ON trim(d.artist_name, ' ') = g.artist_name
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_key ORDER BY play_count DESC,
        total_duration_ms DESC NULLS FIRST, artist_name, artist_id ASC NULLS LAST) AS rank
    FROM joined
)
SELECT window_key, window_label, rank, artist_name AS artist_names, image_url, play_count, listeners,
       total_duration_ms / 60000.0::DOUBLE AS total_minutes,
       total_duration_ms / 3600000.0::DOUBLE AS total_hours,
       total_duration_ms / 86400000.0::DOUBLE AS total_days, last_played_at
FROM ranked WHERE rank <= 50"""

PLAY_NULL_REPORT = "WITH " + PLAYS_CTE + r"""
SELECT listener_id, count(*) AS play_rows, count_if(track_id IS NULL) AS null_track_id,
       count_if(duration_ms IS NULL) AS null_duration_ms,
       count_if(artist_names IS NULL) AS null_artist_names,
       count_if(album_cover_url IS NULL) AS null_album_cover_url
FROM plays GROUP BY 1"""

HISTORY_ARTISTS = "WITH " + FEED_ITEMS_CTE + r"""
SELECT DISTINCT json_extract_string(item, '$.track.artists[0].name') AS artist_name,
       json_extract_string(item, '$.track.artists[0].id') AS artist_id
FROM raw_items
WHERE json_extract_string(item, '$.track.artists[0].name') IS NOT NULL
  AND json_extract_string(item, '$.track.artists[0].id') IS NOT NULL"""

LEAD_ARTIST_IDS = "WITH " + FEED_ITEMS_CTE + r"""
SELECT DISTINCT json_extract_string(item, '$.track.artists[0].id') AS artist_id
FROM raw_items WHERE coalesce(json_extract_string(item, '$.track.artists[0].id'), '') <> ''"""

DUPLICATE_LANDINGS = r"""
SELECT id, count(*) AS copies, count(DISTINCT (listener_id, collected_at, landed_at, payload)) = 1 AS identical
FROM feed_snapshots GROUP BY 1 HAVING count(*) > 1"""

RECONCILE_PLAYS = "WITH " + PLAYS_CTE + r"""
SELECT (SELECT count(*) FROM plays) AS plays_row_count,
       (SELECT max(played_at) FROM typed) AS latest_raw_played_at,
       (SELECT max(played_at) FROM plays) AS latest_fact_played_at"""

# Reporting parameters the named queries are run with.
NOW_SQL = "TIMESTAMP '2026-07-01 00:00:00'"
TODAY_SQL = "DATE '2026-06-15'"
FROM_DATE_SQL = "DATE '2026-01-01'"

ROLLING_LEADERBOARD = r"""
SELECT listener_id, rank, track_id, track_name, artist_names, album_cover_url, play_count, total_minutes
FROM (""" + TOP_TRACKS_ROLLING + r""") WHERE window_key = '30d' AND rank <= 5"""

CALENDAR_LEADERBOARD = r"""
SELECT * FROM (
    SELECT listener_id,
           CAST(row_number() OVER (PARTITION BY listener_id ORDER BY period_start DESC, rank) AS INTEGER) AS position,
           period_start, period_label, rank, track_id, track_name, play_count
    FROM (""" + TOP_TRACKS_CALENDAR + r""") WHERE period_type = 'month')
WHERE position <= 50"""

TOTALS_FOR_WINDOW = r"""
SELECT listener_id, CAST(row_number() OVER (PARTITION BY listener_id ORDER BY window_key) AS INTEGER) AS position,
       window_key, play_count, distinct_track_count, distinct_artist_count, total_minutes
FROM (""" + LISTENING_TOTALS_WINDOWS + ")"

DAILY_TOTALS_RANGE = r"""
SELECT listener_id, CAST(row_number() OVER (PARTITION BY listener_id ORDER BY play_date) AS INTEGER) AS position,
       play_date, play_count, total_minutes
FROM (""" + DAILY_LISTENING_TOTALS + ") WHERE play_date >= " + FROM_DATE_SQL

RECENT_PAGE = r"""
SELECT * FROM (
    SELECT listener_id, CAST(row_number() OVER (PARTITION BY listener_id ORDER BY played_at DESC) AS INTEGER) AS position,
           played_at, track_name, coalesce(artist_names, 'Unknown') AS artist_names, album_name,
           album_cover_url, duration_minutes
    FROM (""" + RECENT_TRACKS + r""")) WHERE position <= 10"""

ALL_TIME_KPIS = r"""
SELECT l.listener_id, coalesce(CAST(floor(t.total_minutes + 0.5) AS BIGINT), 0) AS total_minutes,
       coalesce(t.play_count, 0) AS total_songs, coalesce(t.distinct_artist_count, 0) AS total_artists
FROM (SELECT DISTINCT listener_id FROM feed_snapshots) l
LEFT JOIN (SELECT * FROM (""" + LISTENING_TOTALS_WINDOWS + r""") WHERE window_key = 'all_time') t
USING (listener_id)"""

TODAY_MINUTES = r"""
SELECT l.listener_id,
       CASE WHEN d.listener_id IS NULL THEN NULL ELSE coalesce(d.today, 0.0) END AS minutes
FROM (SELECT DISTINCT listener_id FROM feed_snapshots) l
LEFT JOIN (SELECT listener_id,
                  max(CASE WHEN play_date = """ + TODAY_SQL + r""" THEN floor(total_minutes * 100 + 0.5) / 100 END) AS today
           FROM (""" + DAILY_LISTENING_TOTALS + r""") GROUP BY 1) d USING (listener_id)"""

DAILY_MINUTES_SERIES = r"""
WITH daily AS (""" + DAILY_LISTENING_TOTALS + r"""),
ends AS (SELECT listener_id, greatest(""" + TODAY_SQL + r""", max(play_date)) AS end_date FROM daily GROUP BY 1),
span AS (
    SELECT listener_id, CAST(unnest(generate_series(end_date - INTERVAL 89 DAY, CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS play_date
    FROM ends
),
ordered AS (
    SELECT listener_id, play_date, 0 AS last_flag FROM span WHERE play_date <> """ + TODAY_SQL + r"""
    UNION ALL
    SELECT listener_id, """ + TODAY_SQL + r""", 1 FROM ends
)
SELECT o.listener_id,
       CAST(row_number() OVER (PARTITION BY o.listener_id ORDER BY o.last_flag, o.play_date) AS INTEGER) AS position,
       o.play_date, coalesce(floor(d.total_minutes * 100 + 0.5) / 100, 0.0) AS minutes
FROM ordered o LEFT JOIN daily d USING (listener_id, play_date)"""

DUPLICATE_PLAY_KEYS = "WITH " + PLAYS_CTE + r"""
SELECT listener_id, played_at, count(*) AS occurrences FROM plays
WHERE played_at IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""

SOURCE_FRESHNESS = r"""
WITH stored AS (
    SELECT listener_id, timezone('UTC', collected_at) AS collected_at FROM feed_snapshots
    WHERE json_valid(payload) AND json_type(payload, '$.items') = 'ARRAY'
      AND json_array_length(payload, '$.items') > 0
), newest AS (SELECT listener_id, max(collected_at) AS max_loaded_at FROM stored GROUP BY 1)
SELECT listener_id, max_loaded_at,
       (epoch_us(""" + NOW_SQL + r""") - epoch_us(max_loaded_at)) / 1000000.0 AS age_seconds,
       CASE WHEN (epoch_us(""" + NOW_SQL + r""") - epoch_us(max_loaded_at)) > CAST(21600000000 AS BIGINT) THEN 'error'
            WHEN (epoch_us(""" + NOW_SQL + r""") - epoch_us(max_loaded_at)) > CAST(10800000000 AS BIGINT) THEN 'warn'
            ELSE 'pass' END AS status
FROM newest"""

WAREHOUSE_VALIDATION = "WITH " + PLAYS_CTE + r""",
raw AS (SELECT listener_id, max(played_at) AS latest_raw_played_at FROM typed GROUP BY 1),
fact AS (SELECT listener_id, count(*) AS play_rows, max(played_at) AS latest_fact_played_at FROM plays GROUP BY 1)
SELECT r.listener_id, coalesce(f.play_rows, 0) AS play_rows, r.latest_raw_played_at, f.latest_fact_played_at,
       coalesce(r.latest_raw_played_at = f.latest_fact_played_at, false) AS in_sync
FROM raw r LEFT JOIN fact f USING (listener_id)"""

ALBUM_COVER_URLS = "WITH " + FEED_ITEMS_CTE + r"""
SELECT snapshot_id, position, album_cover_url FROM typed"""

TRACK_ARTIST_NAMES = "WITH " + FEED_ITEMS_CTE + r"""
SELECT snapshot_id, position, artist_names FROM typed"""

PLAYS_AFTER_CURSOR = "WITH " + PLAYS_CTE + r""",
cursor AS (""" + LATEST_CURSOR + r""")
SELECT p.* FROM plays p LEFT JOIN cursor c USING (listener_id)
WHERE c.after_ms IS NULL OR p.played_at > timezone('UTC', to_timestamp(c.after_ms / 1000.0))"""

FEED_SNAPSHOT_INGEST = r"""
SELECT DISTINCT id, listener_id, collected_at, payload FROM feed_snapshots
WHERE json_valid(payload) AND json_type(payload, '$.items') = 'ARRAY'
  AND json_array_length(payload, '$.items') > 0"""

CATALOGUE_CTE = r"""
lookups AS (
    SELECT response_id, fetched_at, CAST(json_extract(body, '$.artists') AS JSON[]) AS arr
    FROM artist_responses
),
entries AS (
    SELECT response_id, fetched_at, unnest(arr) AS a, generate_subscripts(arr, 1) AS pos FROM lookups
),
catalogue AS (
    SELECT json_extract_string(a, '$.id') AS artist_id,
           arg_max({
               'artist_name': json_extract_string(a, '$.name'),
               'image_url': list_sort(list_transform(
                   list_filter(CAST(json_extract(a, '$.images') AS JSON[]), lambda im: json_type(im) = 'OBJECT'),
                   lambda im, i: {'neg': -coalesce(TRY_CAST(json_extract_string(im, '$.height') AS BIGINT), 0),
                                  'pos': i, 'url': json_extract_string(im, '$.url')}))[1].url,
               'profile_url': json_extract_string(a, '$.external_urls.web'),
               'genres': coalesce(CAST(json_extract(a, '$.genres') AS VARCHAR[]), []),
               'popularity': TRY_CAST(json_extract_string(a, '$.popularity') AS INTEGER),
               'fetched_at': fetched_at}, (fetched_at, response_id, pos)) AS r
    FROM entries
    WHERE json_type(a) = 'OBJECT' AND coalesce(json_extract_string(a, '$.id'), '') <> ''
    GROUP BY 1
)"""

PARSE_ARTIST_RESPONSES = "WITH " + CATALOGUE_CTE + r"""
SELECT artist_id, r.artist_name, r.image_url, r.profile_url, r.genres, r.popularity, r.fetched_at FROM catalogue"""

LEAD_IDS_CTE = FEED_ITEMS_CTE + r""",
lead_ids AS (
    SELECT DISTINCT json_extract_string(item, '$.track.artists[0].id') AS artist_id
    FROM raw_items WHERE coalesce(json_extract_string(item, '$.track.artists[0].id'), '') <> ''
),
new_ids AS (SELECT artist_id FROM lead_ids WHERE artist_id NOT IN (SELECT artist_id FROM artists))"""

NEW_ARTIST_IDS = "WITH " + LEAD_IDS_CTE + "\nSELECT artist_id FROM new_ids"

UNRESOLVED_ARTIST_IDS = "WITH " + LEAD_IDS_CTE + "," + CATALOGUE_CTE + r"""
SELECT artist_id FROM new_ids WHERE artist_id NOT IN (SELECT artist_id FROM catalogue)"""

ARTIST_ENRICHMENT_ON_INGEST = "WITH " + LEAD_IDS_CTE + "," + CATALOGUE_CTE + r"""
SELECT artist_id, artist_name, image_url, profile_url, genres, popularity, first_seen_at,
       last_updated_at, updated_at FROM artists
UNION ALL
SELECT c.artist_id, r.artist_name, r.image_url, r.profile_url, r.genres, r.popularity,
       """ + NOW_SQL + ", " + NOW_SQL + ", " + NOW_SQL + r"""
FROM catalogue c WHERE c.artist_id IN (SELECT artist_id FROM new_ids)"""

UPSERT_CTE = r"""
upserted AS (
    SELECT coalesce(u.artist_id, d.artist_id) AS artist_id,
           CASE WHEN u.artist_id IS NOT NULL THEN u.r.artist_name ELSE d.artist_name END AS artist_name,
           CASE WHEN u.artist_id IS NOT NULL THEN u.r.image_url ELSE d.image_url END AS image_url,
           CASE WHEN u.artist_id IS NOT NULL THEN u.r.profile_url ELSE d.profile_url END AS profile_url,
           CASE WHEN u.artist_id IS NOT NULL THEN u.r.genres ELSE d.genres END AS genres,
           CASE WHEN u.artist_id IS NOT NULL THEN u.r.popularity ELSE d.popularity END AS popularity,
           coalesce(d.first_seen_at, """ + NOW_SQL + r""") AS first_seen_at,
           CASE WHEN u.artist_id IS NOT NULL THEN """ + NOW_SQL + r""" ELSE d.last_updated_at END AS last_updated_at,
           CASE WHEN u.artist_id IS NOT NULL THEN """ + NOW_SQL + r""" ELSE d.updated_at END AS updated_at
    FROM artists d FULL OUTER JOIN updates u ON d.artist_id = u.artist_id
)"""

UPSERT_ARTISTS = "WITH " + CATALOGUE_CTE + r""",
updates AS (SELECT * FROM catalogue),""" + UPSERT_CTE + "\nSELECT * FROM upserted"

PLAN_CTE = FEED_ITEMS_CTE + r""",
pairs AS (
    SELECT DISTINCT json_extract_string(item, '$.track.artists[0].name') AS artist_name,
           json_extract_string(item, '$.track.artists[0].id') AS artist_id
    FROM raw_items
    WHERE json_extract_string(item, '$.track.artists[0].name') IS NOT NULL
      AND json_extract_string(item, '$.track.artists[0].id') IS NOT NULL
),
plan AS (
    SELECT p.artist_name, p.artist_id,
           CASE WHEN d.artist_id IS NULL THEN 'NEW'
                WHEN d.image_url IS NULL OR d.genres IS NULL OR d.popularity IS NULL THEN 'UPDATE' END AS status
    FROM pairs p LEFT JOIN artists d USING (artist_id)
)"""

BACKFILL_PLAN = "WITH " + PLAN_CTE + "\nSELECT * FROM plan WHERE status IS NOT NULL"

BACKFILL_SUMMARY = "WITH " + PLAN_CTE + "," + CATALOGUE_CTE + r""",
planned AS (SELECT DISTINCT artist_id, status FROM plan WHERE status IS NOT NULL)
SELECT count_if(status = 'NEW' AND artist_id IN (SELECT artist_id FROM catalogue)) AS added,
       count_if(status = 'UPDATE' AND artist_id IN (SELECT artist_id FROM catalogue)) AS updated,
       count_if(artist_id NOT IN (SELECT artist_id FROM catalogue)) AS unresolved
FROM planned"""

ARTIST_METADATA_BACKFILL = "WITH " + PLAN_CTE + "," + CATALOGUE_CTE + r""",
updates AS (
    SELECT * FROM catalogue WHERE artist_id IN (SELECT artist_id FROM plan WHERE status IS NOT NULL)
),""" + UPSERT_CTE + "\nSELECT * FROM upserted"

ARTISTS_MISSING_METADATA = r"""
SELECT artist_id, artist_name, first_seen_at,
       row_number() OVER (ORDER BY first_seen_at DESC, artist_id) AS position
FROM artists WHERE image_url IS NULL OR genres IS NULL OR popularity IS NULL"""


SESSIONS_CTE = r"""
breaks AS (
    SELECT *, coalesce(played_at - lag(played_at) OVER earlier >= INTERVAL 30 MINUTE, true) AS starts
    FROM plays WINDOW earlier AS (PARTITION BY listener_id ORDER BY played_at)
),
session_plays AS (
    SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY listener_id ORDER BY played_at) AS session FROM breaks
)"""

LISTENER_SESSIONS = "WITH " + PLAYS_CTE + "," + SESSIONS_CTE + r"""
SELECT listener_id, min(played_at) AS started_at, max(played_at) AS ended_at, count(*) AS play_count,
       count(DISTINCT track_id) AS distinct_track_count, sum(duration_ms) / 60000.0::DOUBLE AS total_minutes
FROM session_plays GROUP BY listener_id, session"""

SIMILAR_CTE = SESSIONS_CTE + r""",
members AS (
    SELECT DISTINCT listener_id, session, trim(split_part(artist_names, ',', 1), ' ') AS artist
    FROM session_plays WHERE coalesce(artist_names, '') <> ''
),
artist_sessions AS (SELECT artist, count(*) AS n FROM members GROUP BY 1),
heard_together AS (
    SELECT a.artist, b.artist AS other, count(*) AS shared_sessions
    FROM members a JOIN members b USING (listener_id, session)
    WHERE a.artist <> b.artist GROUP BY 1, 2 HAVING count(*) >= 3
),
scored AS (
    SELECT t.artist AS artist_name, other AS similar_artist, shared_sessions,
           shared_sessions / (x.n + y.n - shared_sessions) AS similarity
    FROM heard_together t JOIN artist_sessions x ON x.artist = t.artist JOIN artist_sessions y ON y.artist = t.other
),
similar_artists AS (
    SELECT *, row_number() OVER (PARTITION BY artist_name
        ORDER BY similarity DESC, shared_sessions DESC, similar_artist) AS rank
    FROM scored QUALIFY rank <= 20
)"""

SIMILAR_ARTISTS = "WITH " + PLAYS_CTE + "," + SIMILAR_CTE + "\nSELECT * FROM similar_artists"

ARTIST_RECOMMENDATIONS = "WITH " + PLAYS_CTE + "," + PRIMARY_CTE + "," + SIMILAR_CTE + r""",
candidates AS (
    SELECT p.listener_id, s.similar_artist AS artist_name, count(*) AS score
    FROM primary_plays p JOIN similar_artists s USING (artist_name)
    GROUP BY 1, 2
)
SELECT listener_id, row_number() OVER (PARTITION BY listener_id ORDER BY score DESC, artist_name) AS rank,
       artist_name, score
FROM candidates
WHERE (listener_id, artist_name) NOT IN (SELECT (listener_id, artist_name) FROM primary_plays)
QUALIFY rank <= 20"""

YEARLY_RECAP = "WITH " + PLAYS_CTE + "," + PRIMARY_CTE + r""",
totals AS (
    SELECT listener_id, year(played_at) AS year, count(*) AS play_count,
           sum(duration_ms) / 60000.0::DOUBLE AS total_minutes, count(DISTINCT track_id) AS distinct_track_count
    FROM plays GROUP BY 1, 2
),
variety AS (
    SELECT p.listener_id, year(p.played_at) AS year, count(DISTINCT artist_name) AS distinct_artist_count,
           count(DISTINCT artist_name) FILTER (NOT EXISTS (
               SELECT 1 FROM primary_plays e WHERE e.listener_id = p.listener_id AND e.artist_name = p.artist_name
                                               AND year(e.played_at) < year(p.played_at))) AS new_artist_count
    FROM primary_plays p GROUP BY 1, 2
),
days AS (SELECT DISTINCT listener_id, year(played_at) AS year, CAST(played_at AS DATE) AS day FROM plays),
day_runs AS (
    SELECT a.listener_id, a.year, date_diff('day', a.day, b.day) + 1 AS length
    FROM days a JOIN days b ON a.listener_id = b.listener_id AND a.year = b.year AND a.day <= b.day
    JOIN days c ON c.listener_id = a.listener_id AND c.year = a.year AND c.day BETWEEN a.day AND b.day
    GROUP BY a.listener_id, a.year, a.day, b.day HAVING count(*) = date_diff('day', a.day, b.day) + 1
),
streaks AS (SELECT listener_id, year, CAST(max(length) AS INTEGER) AS longest_streak_days FROM day_runs GROUP BY 1, 2),
track AS (SELECT * FROM (""" + TOP_TRACKS_CALENDAR + r""") WHERE period_type = 'year' AND rank = 1),
artist AS (SELECT * FROM (""" + TOP_ARTISTS_CALENDAR + r""") WHERE period_type = 'year' AND rank = 1),
genre AS (SELECT * FROM (""" + TOP_GENRES_CALENDAR + r""") WHERE period_type = 'year' AND rank = 1)
SELECT t.listener_id, CAST(t.year AS INTEGER) AS year, play_count, total_minutes, distinct_track_count,
       coalesce(distinct_artist_count, 0) AS distinct_artist_count, coalesce(new_artist_count, 0) AS new_artist_count,
       longest_streak_days,
       (SELECT track_id FROM track c WHERE c.listener_id = t.listener_id AND year(c.period_start) = t.year) AS top_track_id,
       (SELECT track_name FROM track c WHERE c.listener_id = t.listener_id AND year(c.period_start) = t.year) AS top_track_name,
       (SELECT artist_names FROM artist c WHERE c.listener_id = t.listener_id AND year(c.period_start) = t.year) AS top_artist,
       (SELECT genre FROM genre c WHERE c.listener_id = t.listener_id AND year(c.period_start) = t.year) AS top_genre
FROM totals t LEFT JOIN variety USING (listener_id, year) LEFT JOIN streaks USING (listener_id, year)"""

FEED_GAPS = "WITH " + FEED_ITEMS_CTE + r""",
responses AS (
    SELECT s.id, s.listener_id, s.collected_at, CAST(count(*) AS INTEGER) AS item_count,
           coalesce(count(*) >= CASE WHEN json_type(any_value(payload), '$.limit') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                                     THEN CAST(json_extract(any_value(payload), '$.limit') AS DOUBLE) END, false) AS is_full,
           min(played_at) AS earliest, max(played_at) AS latest
    FROM typed t JOIN src s ON s.id = t.snapshot_id GROUP BY 1, 2, 3
),
known AS (
    SELECT *, max(latest) OVER (PARTITION BY listener_id ORDER BY collected_at, id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_known
    FROM responses
)
SELECT id AS snapshot_id, listener_id, collected_at, item_count, last_known AS last_known_played_at,
       earliest AS first_new_played_at, (epoch_us(earliest) - epoch_us(last_known)) / 60000000.0::DOUBLE AS gap_minutes
FROM known WHERE is_full AND earliest > last_known"""

LISTENER_RETENTION = "WITH " + PLAYS_CTE + r""",
active AS (SELECT DISTINCT listener_id, date_trunc('month', played_at) AS activity_month FROM plays),
cohorts AS (SELECT listener_id, min(activity_month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
grid AS (
    SELECT *, unnest(generate_series(CAST(cohort_month AS TIMESTAMP), (SELECT max(CAST(activity_month AS TIMESTAMP)) FROM active),
                                     INTERVAL 1 MONTH)) AS activity_month
    FROM sizes
),
counted AS (
    SELECT *, (SELECT count(*) FROM cohorts c JOIN active a USING (listener_id)
               WHERE c.cohort_month = g.cohort_month AND a.activity_month = g.activity_month) AS active_listeners
    FROM grid g
)
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(activity_month AS DATE) AS activity_month,
       CAST(date_diff('month', cohort_month, activity_month) AS INTEGER) AS months_since, cohort_size,
       active_listeners, active_listeners / cohort_size AS retention
FROM counted"""


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL, for the queries stated here."""
    return {
        "play_history_build": PLAY_HISTORY_BUILD,
        "rejected_feed_items": REJECTED_FEED_ITEMS,
        "feed_items": FEED_ITEMS,
        "snapshot_parse_status": SNAPSHOT_PARSE_STATUS,
        "latest_cursor": LATEST_CURSOR,
        "daily_listening_totals": DAILY_LISTENING_TOTALS,
        "listening_totals_windows": LISTENING_TOTALS_WINDOWS,
        "top_tracks_rolling": TOP_TRACKS_ROLLING,
        "top_artists_rolling": TOP_ARTISTS_ROLLING,
        "top_genres_calendar": TOP_GENRES_CALENDAR,
        "global_daily_totals": GLOBAL_DAILY_TOTALS,
        "recent_tracks": RECENT_TRACKS,
        "track_play_measures": TRACK_PLAY_MEASURES,
        "rank_top_n": RANK_TOP_N,
        "latest_track_metadata": LATEST_TRACK_METADATA,
        "primary_artist_plays": PRIMARY_ARTIST_PLAYS,
        "primary_genre_plays": PRIMARY_GENRE_PLAYS,
        "trailing_window_plays": TRAILING_WINDOW_PLAYS,
        "calendar_period_plays": CALENDAR_PERIOD_PLAYS,
        "top_tracks_calendar": TOP_TRACKS_CALENDAR,
        "top_artists_calendar": TOP_ARTISTS_CALENDAR,
        "top_genres_rolling": TOP_GENRES_ROLLING,
        "global_top_tracks_calendar": GLOBAL_TOP_TRACKS_CALENDAR,
        "global_top_artists_rolling": GLOBAL_TOP_ARTISTS_ROLLING,
        "play_null_report": PLAY_NULL_REPORT,
        "history_artists": HISTORY_ARTISTS,
        "lead_artist_ids": LEAD_ARTIST_IDS,
        "duplicate_landings": DUPLICATE_LANDINGS,
        "reconcile_plays": RECONCILE_PLAYS,
        "rolling_leaderboard": ROLLING_LEADERBOARD,
        "calendar_leaderboard": CALENDAR_LEADERBOARD,
        "totals_for_window": TOTALS_FOR_WINDOW,
        "daily_totals_range": DAILY_TOTALS_RANGE,
        "recent_page": RECENT_PAGE,
        "all_time_kpis": ALL_TIME_KPIS,
        "today_minutes": TODAY_MINUTES,
        "daily_minutes_series": DAILY_MINUTES_SERIES,
        "duplicate_play_keys": DUPLICATE_PLAY_KEYS,
        "source_freshness": SOURCE_FRESHNESS,
        "warehouse_validation": WAREHOUSE_VALIDATION,
        "album_cover_urls": ALBUM_COVER_URLS,
        "track_artist_names": TRACK_ARTIST_NAMES,
        "plays_after_cursor": PLAYS_AFTER_CURSOR,
        "feed_snapshot_ingest": FEED_SNAPSHOT_INGEST,
        "parse_artist_responses": PARSE_ARTIST_RESPONSES,
        "new_artist_ids": NEW_ARTIST_IDS,
        "unresolved_artist_ids": UNRESOLVED_ARTIST_IDS,
        "artist_enrichment_on_ingest": ARTIST_ENRICHMENT_ON_INGEST,
        "upsert_artists": UPSERT_ARTISTS,
        "backfill_plan": BACKFILL_PLAN,
        "backfill_summary": BACKFILL_SUMMARY,
        "artist_metadata_backfill": ARTIST_METADATA_BACKFILL,
        "artists_missing_metadata": ARTISTS_MISSING_METADATA,
        "listener_sessions": LISTENER_SESSIONS,
        "similar_artists": SIMILAR_ARTISTS,
        "artist_recommendations": ARTIST_RECOMMENDATIONS,
        "yearly_recap": YEARLY_RECAP,
        "feed_gaps": FEED_GAPS,
        "listener_retention": LISTENER_RETENTION,
    }
