-- Users per plan and status of their latest subscription.
WITH cur AS (
  SELECT user_id, plan, status FROM subscriptions
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY dt_current_timestamp DESC, id DESC) = 1
)
SELECT plan, status, count(*) AS users FROM cur GROUP BY ALL
