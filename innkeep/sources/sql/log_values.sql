-- uses: log_entries
-- One row per name in a readable payload, converted to the type of its column.
WITH members AS (
    SELECT entry_id, verb, entity,
           unnest(json_keys(payload)) AS column_name,
           unnest(json_extract_string(payload, '$.*')) AS raw_text,
           generate_subscripts(json_keys(payload), 1) AS place
    FROM (SELECT * REPLACE (CASE WHEN readable THEN payload END AS payload) FROM log_entries)
), kinds(entity, column_name, kind) AS (
    VALUES ('person', 'age', 'int'), ('person', 'date_of_birth', 'date'),
           ('hotel_customer', 'pas_number', 'bigint'),
           ('room_type', 'capacity', 'int'), ('room_type', 'pet_friendly', 'int'),
           ('room_type', 'smoke_friendly', 'int'),
           ('room', 'floor', 'int'), ('room', 'cost', 'money'), ('room', 'is_reserved', 'int'),
           ('hotel_service', 'price', 'money'),
           ('reservation', 'arrival', 'date'), ('reservation', 'departure', 'date'),
           ('reservation', 'total', 'money'), ('reservation', 'people_amount', 'int'),
           ('payment', 'amount', 'money'), ('payment', 'pay_time', 'time')
), given AS (
    SELECT *,
           CASE WHEN regexp_full_match(raw_text, '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(raw_text AS DECIMAL(38, 0)) END AS whole,
           '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'
           || if(kind = 'time', '( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?', '') AS time_form
    FROM members LEFT JOIN kinds USING (entity, column_name)
    QUALIFY place = max(place) OVER (PARTITION BY entry_id, column_name)
)
SELECT entry_id, verb, column_name, raw_text, kind,
       CASE kind WHEN 'int' THEN TRY_CAST(whole AS INTEGER)
                 WHEN 'bigint' THEN TRY_CAST(whole AS BIGINT)
                 WHEN 'money' THEN TRY_CAST(whole AS DECIMAL(18, 0))::BIGINT END AS number_value,
       CASE WHEN kind IN ('date', 'time') AND regexp_full_match(raw_text, time_form)
                 AND raw_text NOT LIKE '0000%'
            THEN TRY_CAST(raw_text AS TIMESTAMP) END AS time_value,
       CASE WHEN coalesce(raw_text, '') = '' THEN 'missing'
            WHEN kind IS NOT NULL AND number_value IS NULL AND time_value IS NULL THEN 'unreadable'
            ELSE 'ok' END AS state
FROM given
