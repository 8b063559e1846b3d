-- Seconds from each lead trigger to the first outbound touch at or after it, written as
-- "join every later touch, then rank" over the landed CRM and booking rows.
WITH crm AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY entity_type, entity_id, location_id
            ORDER BY updated_at_ts DESC NULLS LAST, event_ts DESC NULLS LAST, ingested_at DESC NULLS LAST, payload_json DESC
        ) AS rn
        FROM crm_raw
    ) WHERE rn = 1
),
booking AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY entity_type, entity_id
            ORDER BY updated_at_ts DESC NULLS LAST, event_ts DESC NULLS LAST, ingested_at DESC NULLS LAST, payload_json DESC
        ) AS rn
        FROM booking_raw
    ) WHERE rn = 1
),
crm_fields AS (
    SELECT
        entity_type, entity_id, location_id,
        NULLIF(regexp_replace(json_extract_string(payload_json, '$.contactId'), '^\s+|\s+$', '', 'g'), '') AS contact_ref,
        lower(NULLIF(regexp_replace(json_extract_string(payload_json, '$.direction'), '^\s+|\s+$', '', 'g'), '')) AS direction,
        regexp_replace(lower(NULLIF(regexp_replace(json_extract_string(payload_json, '$.messageType'), '^\s+|\s+$', '', 'g'), '')), '^type_', '') AS message_type,
        json_extract_string(payload_json, '$.userId') AS user_id,
        lower(NULLIF(regexp_replace(json_extract_string(payload_json, '$.email'), '^\s+|\s+$', '', 'g'), '')) AS email_norm,
        regexp_replace(COALESCE(json_extract_string(payload_json, '$.dateAdded'), json_extract_string(payload_json, '$.createdAt'), ''), '^\s+|\s+$', '', 'g') AS t_text
    FROM crm
),
crm_typed AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(t_text, '-?[0-9]+(\.[0-9]+)?') THEN
                CASE WHEN abs(CAST(t_text AS DOUBLE)) > 1e10
                     THEN make_timestamp(CAST(CAST(t_text AS DOUBLE) AS BIGINT) * 1000)
                     ELSE make_timestamp(CAST(CAST(t_text AS DOUBLE) * 1000000 AS BIGINT)) END
            WHEN regexp_matches(t_text, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN TRY_CAST(t_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            ELSE TRY_CAST(t_text AS TIMESTAMP)
        END AS t
    FROM crm_fields
),
contacts AS (
    SELECT c.location_id, c.entity_id AS contact_id, c.email_norm, s.last_seen_at
    FROM crm_typed c
    JOIN (
        SELECT location_id, entity_id, max(ingested_at) AS last_seen_at
        FROM crm_raw WHERE entity_type = 'contact' GROUP BY location_id, entity_id
    ) s ON s.location_id = c.location_id AND s.entity_id = c.entity_id
    WHERE c.entity_type = 'contact'
),
first_forms AS (
    SELECT 'form_fill' AS trigger_type, entity_id AS trigger_id, location_id, contact_ref AS contact_id, t AS trigger_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY location_id, contact_ref ORDER BY t, entity_id) AS k
        FROM crm_typed
        WHERE entity_type = 'form_submission' AND contact_ref IS NOT NULL AND t IS NOT NULL
    ) WHERE k = 1
),
invitees AS (
    SELECT entity_id AS invitee_id,
        lower(NULLIF(regexp_replace(json_extract_string(payload_json, '$.email'), '^\s+|\s+$', '', 'g'), '')) AS email_norm,
        regexp_replace(COALESCE(json_extract_string(payload_json, '$.created_at'), ''), '^\s+|\s+$', '', 'g') AS c_text
    FROM booking WHERE entity_type = 'invitee'
),
invitees_typed AS (
    SELECT invitee_id, email_norm,
        CASE
            WHEN regexp_full_match(c_text, '-?[0-9]+(\.[0-9]+)?') THEN
                CASE WHEN abs(CAST(c_text AS DOUBLE)) > 1e10
                     THEN make_timestamp(CAST(CAST(c_text AS DOUBLE) AS BIGINT) * 1000)
                     ELSE make_timestamp(CAST(CAST(c_text AS DOUBLE) * 1000000 AS BIGINT)) END
            WHEN regexp_matches(c_text, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN TRY_CAST(c_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            ELSE TRY_CAST(c_text AS TIMESTAMP)
        END AS created_at
    FROM invitees
),
booked AS (
    SELECT 'booking' AS trigger_type, invitee_id AS trigger_id, location_id, contact_id, created_at AS trigger_at
    FROM (
        SELECT i.invitee_id, i.created_at, c.location_id, c.contact_id,
            row_number() OVER (PARTITION BY i.invitee_id ORDER BY c.last_seen_at DESC NULLS LAST, c.contact_id, c.location_id) AS k
        FROM invitees_typed i JOIN contacts c ON c.email_norm = i.email_norm
        WHERE i.email_norm IS NOT NULL
    ) WHERE k = 1
),
triggers AS (SELECT * FROM first_forms UNION ALL SELECT * FROM booked),
touches AS (
    SELECT location_id, contact_ref AS contact_id, entity_id AS touch_id, t AS touch_at, user_id,
        CASE WHEN entity_type = 'call' THEN 'call' ELSE message_type END AS channel,
        CASE WHEN entity_type = 'call' THEN 0 WHEN message_type = 'sms' THEN 1 ELSE 2 END AS channel_rank
    FROM crm_typed
    WHERE contact_ref IS NOT NULL AND t IS NOT NULL AND direction LIKE '%out%'
      AND (entity_type = 'call' OR (entity_type = 'message' AND message_type IN ('sms', 'email')))
),
ranked AS (
    SELECT tr.*, to_.touch_id, to_.channel AS touch_channel, to_.touch_at, to_.user_id AS touch_user_id,
        row_number() OVER (
            PARTITION BY tr.trigger_type, tr.trigger_id
            ORDER BY to_.touch_at NULLS LAST, to_.channel_rank, to_.touch_id
        ) AS k
    FROM triggers tr
    LEFT JOIN touches to_
        ON to_.location_id = tr.location_id AND to_.contact_id = tr.contact_id AND to_.touch_at >= tr.trigger_at
)
SELECT trigger_type, trigger_id, location_id, contact_id, trigger_at, touch_id, touch_channel, touch_at, touch_user_id,
    date_sub('second', trigger_at, touch_at) AS seconds_to_touch,
    CASE
        WHEN touch_at IS NULL THEN 'no outbound yet'
        WHEN date_sub('second', trigger_at, touch_at) <= 300 THEN '0-5m'
        WHEN date_sub('second', trigger_at, touch_at) <= 1800 THEN '5-30m'
        WHEN date_sub('second', trigger_at, touch_at) <= 2700 THEN '30-45m'
        WHEN date_sub('second', trigger_at, touch_at) <= 7200 THEN '45m-2h'
        ELSE '2h+'
    END AS band,
    COALESCE(date_sub('second', trigger_at, touch_at) <= 2700, false) AS within_sla
FROM ranked
WHERE k = 1
