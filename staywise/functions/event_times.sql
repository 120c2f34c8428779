-- Every raw time text of the two collections with the UTC instant that it spells.
SELECT raw_timestamp,
       CASE WHEN regexp_full_match(raw_timestamp, '[0-9]{1,13}')
            THEN make_timestamp(TRY_CAST(raw_timestamp AS BIGINT) * 1000)
            WHEN regexp_full_match(raw_timestamp,
                 '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?')
            THEN TRY_CAST(regexp_replace(raw_timestamp, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                 - coalesce(
                     TRY_CAST(nullif(regexp_extract(raw_timestamp, '\+(\d\d:\d\d)$', 1), '') || ':00' AS INTERVAL),
                     -TRY_CAST(nullif(regexp_extract(raw_timestamp, '-(\d\d:\d\d)$', 1), '') || ':00' AS INTERVAL),
                     INTERVAL 0 SECOND)
       END AS event_time
FROM (SELECT raw_timestamp FROM user_activity_logs UNION SELECT raw_timestamp FROM product_events)
