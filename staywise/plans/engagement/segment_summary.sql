-- uses: engagement_segments
SELECT segment, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share,
       avg(session_count) AS avg_session_count
FROM engagement_segments
GROUP BY segment
ORDER BY count(*) DESC, segment
