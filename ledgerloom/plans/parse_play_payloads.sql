-- One row per played item of every readable payload.
WITH p AS (
    SELECT payload_id, listener_id, fetched_at,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY'
                THEN json_transform(body, '{"items": [{"played_at": "VARCHAR", "track": {"id": "VARCHAR", "name": "VARCHAR", "duration_ms": "INTEGER", "popularity": "INTEGER", "external_urls": {"web": "VARCHAR"}, "artists": [{"id": "VARCHAR", "name": "VARCHAR", "external_urls": {"web": "VARCHAR"}}], "album": {"id": "VARCHAR", "name": "VARCHAR", "release_date": "VARCHAR", "total_tracks": "INTEGER", "external_urls": {"web": "VARCHAR"}, "artists": [{"id": "VARCHAR"}]}}}]}').items END AS items
    FROM play_payloads
),
items AS (
    SELECT payload_id, listener_id, fetched_at, CAST(pos AS INTEGER) AS position, items[pos + 1] AS it
    FROM (SELECT *, unnest(range(len(items))) AS pos FROM p WHERE items IS NOT NULL)
)
SELECT payload_id, listener_id, fetched_at, position, it.played_at AS played_at, it.track.id AS song_id, it.track.name AS song_name,
       it.track.duration_ms AS duration_ms, it.track.popularity AS popularity, it.track.external_urls.web AS url, it.track.album.id AS album_id,
       list_transform(it.track.artists, lambda a: a.id) AS artist_ids,
       coalesce(list_transform(it.track.album.artists, lambda a: a.id), []::VARCHAR[]) AS album_artist_ids
FROM items
