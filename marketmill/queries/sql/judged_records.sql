-- Every stream record with its decoded body, typed amount and time, and the reason if it is unreadable.
WITH decoded AS MATERIALIZED (
    SELECT *, CASE
        WHEN regexp_full_match(payload, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
        THEN try(decode(from_base64(payload)))
    END AS json_text
    FROM stream_records
),
parsed AS MATERIALIZED (SELECT *, if(try(json_type(json_text)) = 'OBJECT', json_text, NULL) AS body FROM decoded),
typed AS (
    SELECT
        *,
        if(regexp_full_match(amount_text, ${decimal_form}), try_cast(amount_text AS DECIMAL(12, 2)), NULL) AS amount,
        ${utc_of_iso_text} AS event_time
    FROM (SELECT *, body ->> 'amount' AS amount_text, body ->> 'event_timestamp' AS iso_text FROM parsed)
)
SELECT *, CASE
    WHEN json_text IS NULL THEN 'encoding'
    WHEN body IS NULL THEN 'json'
    WHEN amount_text IS NOT NULL AND amount IS NULL THEN 'amount'
    WHEN iso_text IS NOT NULL AND event_time IS NULL THEN 'timestamp'
END AS reason
FROM typed
