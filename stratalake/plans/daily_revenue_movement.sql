-- Each day's active subscribers and monthly revenue, and what single users added or took away since the day before.
WITH s AS (SELECT *, CAST(left(dt_current_timestamp, 10) AS DATE) AS day FROM subscriptions),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM s),
held AS (SELECT days.day, user_id, arg_max(struct_pack(plan := plan, status := status), struct_pack(at := dt_current_timestamp, id := id)) AS c
         FROM days JOIN s ON s.day <= days.day GROUP BY ALL),
paid AS (SELECT day, user_id, coalesce(c.status = 'Active', false) AS active,
                CASE WHEN c.status = 'Active' THEN (SELECT CASE plan WHEN 'Basic' THEN 6 WHEN 'Bronze' THEN 8 WHEN 'Business' THEN 10 WHEN 'Diamond' THEN 14
  WHEN 'Essential' THEN 9 WHEN 'Gold' THEN 25 WHEN 'Platinum' THEN 9 WHEN 'Premium' THEN 13
  WHEN 'Professional' THEN 17 WHEN 'Silver' THEN 11 WHEN 'Standard' THEN 13 WHEN 'Starter' THEN 5
  WHEN 'Student' THEN 2 ELSE 0 END FROM (SELECT c.plan AS plan)) ELSE 0 END AS price FROM held),
moved AS (SELECT *, price - coalesce(lag(price) OVER (PARTITION BY user_id ORDER BY day), 0) AS change FROM paid)
SELECT day, count(*) FILTER (active) AS subscribers, CAST(sum(price) AS DECIMAL(24,2)) AS revenue,
       CAST(sum(greatest(change, 0)) AS DECIMAL(24,2)) AS gained, CAST(sum(greatest(-change, 0)) AS DECIMAL(24,2)) AS lost
FROM moved GROUP BY day
