-- uses: event_times
WITH views AS (
    SELECT DISTINCT user_id, client_info.device AS device, event_time, split_part(client_info.page_path, '?', 1) AS page
    FROM product_events JOIN event_times USING (raw_timestamp)
    WHERE user_id != 0 AND event_time IS NOT NULL AND client_info.page_path IS NOT NULL
)
SELECT device, from_page, to_page, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY device, from_page) AS share
FROM (SELECT device, page AS from_page,
             lead(page) OVER (PARTITION BY user_id, device, CAST(event_time AS DATE)
                              ORDER BY event_time, page) AS to_page
      FROM views)
WHERE to_page IS NOT NULL
GROUP BY device, from_page, to_page
