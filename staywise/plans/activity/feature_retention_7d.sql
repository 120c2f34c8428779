-- uses: feature_days
SELECT feature, strftime(event_date, '%Y-%m-%d') AS date, count(*) AS dau, count(*) FILTER (comes_back) AS retention_7d
FROM feature_days
GROUP BY ALL
