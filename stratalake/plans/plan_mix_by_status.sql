-- Distinct subscriptions per plan and status with price, importance and revenue.
SELECT plan, status, CASE WHEN plan IN ('Business', 'Diamond', 'Gold', 'Platinum', 'Premium') THEN 'High'
  WHEN plan IN ('Bronze', 'Essential', 'Professianl', 'Silver', 'Standard') THEN 'Normal' ELSE 'Low' END AS importance, CAST(CASE plan WHEN 'Basic' THEN 6 WHEN 'Bronze' THEN 8 WHEN 'Business' THEN 10 WHEN 'Diamond' THEN 14
  WHEN 'Essential' THEN 9 WHEN 'Gold' THEN 25 WHEN 'Platinum' THEN 9 WHEN 'Premium' THEN 13
  WHEN 'Professional' THEN 17 WHEN 'Silver' THEN 11 WHEN 'Standard' THEN 13 WHEN 'Starter' THEN 5
  WHEN 'Student' THEN 2 ELSE 0 END AS DECIMAL(4,2)) AS price, count(*) AS subscriptions,
       CAST(CAST(CASE plan WHEN 'Basic' THEN 6 WHEN 'Bronze' THEN 8 WHEN 'Business' THEN 10 WHEN 'Diamond' THEN 14
  WHEN 'Essential' THEN 9 WHEN 'Gold' THEN 25 WHEN 'Platinum' THEN 9 WHEN 'Premium' THEN 13
  WHEN 'Professional' THEN 17 WHEN 'Silver' THEN 11 WHEN 'Standard' THEN 13 WHEN 'Starter' THEN 5
  WHEN 'Student' THEN 2 ELSE 0 END AS DECIMAL(4,2)) * count(*) AS DECIMAL(24,2)) AS revenue
FROM (SELECT DISTINCT * FROM subscriptions) GROUP BY plan, status
