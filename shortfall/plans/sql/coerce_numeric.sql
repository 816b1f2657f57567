-- Each schemaless record's amount.
WITH fields AS (
    SELECT record_id,
           [upper(regexp_replace(f.field_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) FOR f IN raw_fields] AS names,
           [regexp_replace(f.field_value, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') FOR f IN raw_fields] AS texts
    FROM revenue_extract
),
picked AS (
    SELECT record_id, nullif(texts[list_position(names, 'BRANCH_ID')], '') AS branch_id,
           texts[list_position(names, 'TS')] AS ts_text, texts[list_position(names, 'AMOUNT')] AS amount_text
    FROM fields
),
typed AS (
    SELECT record_id, branch_id,
           if(strftime(try_cast(ts_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = ts_text AND length(ts_text) = 19,
              try_cast(ts_text AS TIMESTAMP), NULL) AS ts,
           if(regexp_full_match(amount_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
              try_cast(amount_text AS DECIMAL(18,6)), NULL) AS number
    FROM picked
),
parsed AS (
    SELECT record_id, branch_id, ts, coalesce(number, 0) AS amount, number IS NULL AS amount_defaulted,
           branch_id IS NOT NULL AND ts IS NOT NULL AS accepted
    FROM typed
)
SELECT record_id, amount FROM parsed
