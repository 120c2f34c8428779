-- uses: normalized_activity
SELECT plan_tier,
       CAST(row_number() OVER (PARTITION BY plan_tier ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank_in_tier,
       user_id, count(*) AS engagement_score
FROM normalized_activity
WHERE plan_tier IS NOT NULL AND user_id IS NOT NULL
GROUP BY plan_tier, user_id
QUALIFY rank_in_tier <= 20
