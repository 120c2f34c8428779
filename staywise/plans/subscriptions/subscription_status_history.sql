WITH states AS (
    SELECT subscription_id, NULL AS change_id, NULL AS changed_at, struct_pack(plan_id, status) AS state
    FROM subscriptions
    UNION
    SELECT subscription_id, change_id, make_timestamp(epoch_us(changed_at)),
           if(change_kind = 'delete', NULL, struct_pack(plan_id, status))
    FROM subscription_changes
), runs AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY subscription_id ORDER BY change_id NULLS FIRST) AS valid_to
    FROM (FROM states
          QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY subscription_id ORDER BY change_id NULLS FIRST))
)
SELECT subscription_id,
       CAST(row_number() OVER (PARTITION BY subscription_id ORDER BY change_id NULLS FIRST) AS INTEGER) AS version,
       state.plan_id, state.status, changed_at AS valid_from, valid_to
FROM runs
WHERE state IS NOT NULL
