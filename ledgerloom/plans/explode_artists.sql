-- Every played item's track artists, one row per artist.
WITH p AS (
    SELECT payload_id, listener_id, fetched_at,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY'
                THEN json_transform(body, '{"items": [{"played_at": "VARCHAR", "track": {"id": "VARCHAR", "name": "VARCHAR", "duration_ms": "INTEGER", "popularity": "INTEGER", "external_urls": {"web": "VARCHAR"}, "artists": [{"id": "VARCHAR", "name": "VARCHAR", "external_urls": {"web": "VARCHAR"}}], "album": {"id": "VARCHAR", "name": "VARCHAR", "release_date": "VARCHAR", "total_tracks": "INTEGER", "external_urls": {"web": "VARCHAR"}, "artists": [{"id": "VARCHAR"}]}}}]}').items END AS items
    FROM play_payloads
),
items AS (
    SELECT payload_id, listener_id, fetched_at, CAST(pos AS INTEGER) AS position, items[pos + 1] AS it
    FROM (SELECT *, unnest(range(len(items))) AS pos FROM p WHERE items IS NOT NULL)
),
art AS (SELECT payload_id, position, it.track.artists AS a FROM items WHERE it.track.artists IS NOT NULL)
SELECT payload_id, position, CAST(k AS INTEGER) AS artist_position, a[k + 1].id AS artist_id, a[k + 1].name AS name, a[k + 1].external_urls.web AS url
FROM (SELECT *, unnest(range(len(a))) AS k FROM art)
