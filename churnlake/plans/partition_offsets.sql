-- Offset range, gaps, repeats and time span per topic partition.
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
    count(DISTINCT "offset") AS messages,
    max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
    count(*) - count(DISTINCT "offset") AS repeated_rows,
    min(published_at) AS first_published, max(published_at) AS last_published
FROM event_messages GROUP BY ALL
