-- One row per event and counter that it raises.
SELECT
    printf('METRIC#%s#%02d', event_date::VARCHAR, event_hour) AS pk,
    sk,
    if(sk = 'GMV', amount, 1) AS increment,
    arrived_at
FROM (SELECT *, unnest(['GMV', 'ORDER_COUNT', 'ACTIVE_USERS']) AS sk FROM (${stream_event_archive}))
WHERE sk = 'ACTIVE_USERS' OR event_type = 'PURCHASE'
