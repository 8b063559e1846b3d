-- Newest version per source key of card_raw: rank the landed rows per key and keep the first;
-- rows tied on the version order and payload are told apart by their remaining columns.
SELECT object_type, object_id, event_ts, ingested_at, source, payload_json, backfill_run_id, is_backfill
FROM (
    SELECT *, row_number() OVER (PARTITION BY object_type, object_id ORDER BY event_ts DESC NULLS LAST, ingested_at DESC NULLS LAST, payload_json DESC, source DESC NULLS LAST, backfill_run_id DESC NULLS LAST, is_backfill DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM card_raw)
)
WHERE rn = 1
