-- Newest version per source key of booking_raw: rank the landed rows per key and keep the first;
-- rows tied on the version order and payload are told apart by their remaining columns.
SELECT entity_type, entity_id, parent_id, organization_uri, user_uri, event_ts, updated_at_ts, ingested_at, source, payload_json, backfill_run_id, is_backfill, partition_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_type, entity_id ORDER BY updated_at_ts DESC NULLS LAST, event_ts DESC NULLS LAST, ingested_at DESC NULLS LAST, payload_json DESC, parent_id DESC NULLS LAST, organization_uri DESC NULLS LAST, user_uri DESC NULLS LAST, source DESC NULLS LAST, backfill_run_id DESC NULLS LAST, is_backfill DESC NULLS LAST, partition_date DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM booking_raw)
)
WHERE rn = 1
