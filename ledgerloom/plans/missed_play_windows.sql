-- Full polls whose earliest play is later than the previous readable poll's latest play.
WITH v AS (
    SELECT payload_id, listener_id, fetched_at, body,
        CASE WHEN body IS NULL THEN 'null_body'
             WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.items'), '') <> 'ARRAY' THEN 'malformed'
             WHEN json_array_length(body, '$.items') = 0 THEN 'empty' ELSE 'ok' END AS status
    FROM play_payloads
),
f AS (SELECT *, CASE WHEN body IS NOT NULL THEN first_value(payload_id) OVER (PARTITION BY body ORDER BY fetched_at, payload_id) END AS first_id FROM v),
p AS (
    SELECT payload_id, listener_id, fetched_at,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY'
                THEN json_transform(body, '{"items": [{"played_at": "VARCHAR", "track": {"id": "VARCHAR", "name": "VARCHAR", "duration_ms": "INTEGER", "popularity": "INTEGER", "external_urls": {"web": "VARCHAR"}, "artists": [{"id": "VARCHAR", "name": "VARCHAR", "external_urls": {"web": "VARCHAR"}}], "album": {"id": "VARCHAR", "name": "VARCHAR", "release_date": "VARCHAR", "total_tracks": "INTEGER", "external_urls": {"web": "VARCHAR"}, "artists": [{"id": "VARCHAR"}]}}}]}').items END AS items
    FROM play_payloads
),
items AS (
    SELECT payload_id, listener_id, fetched_at, CAST(pos AS INTEGER) AS position, items[pos + 1] AS it
    FROM (SELECT *, unnest(range(len(items))) AS pos FROM p WHERE items IS NOT NULL)
),
ok AS (SELECT payload_id, listener_id, fetched_at, CAST(json_array_length(body, '$.items') AS INTEGER) AS n FROM f
       WHERE status = 'ok' AND (first_id IS NULL OR first_id = payload_id)),
times AS (
    SELECT payload_id,
           min(CASE WHEN regexp_full_match(it.played_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
                    THEN CAST(regexp_replace(it.played_at, 'Z$', '') AS TIMESTAMP) END) AS earliest,
           max(CASE WHEN regexp_full_match(it.played_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
                    THEN CAST(regexp_replace(it.played_at, 'Z$', '') AS TIMESTAMP) END) AS latest
    FROM items GROUP BY 1
),
polls AS (SELECT o.*, t.earliest, t.latest FROM ok o JOIN times t USING (payload_id) WHERE t.earliest IS NOT NULL),
seq AS (SELECT *, lag(payload_id) OVER w AS prev_payload_id, lag(latest) OVER w AS prev_latest
        FROM polls WINDOW w AS (PARTITION BY listener_id ORDER BY fetched_at, payload_id))
SELECT listener_id, prev_payload_id, payload_id, prev_latest AS gap_start, earliest AS gap_end
FROM seq WHERE prev_payload_id IS NOT NULL AND n = 50 AND earliest > prev_latest
