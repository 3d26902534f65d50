-- Active card payers without an unexpired card on the day of the latest subscription delivery.
WITH day AS (SELECT CAST(left(max(dt_current_timestamp), 10) AS DATE) AS b FROM subscriptions),
subscribed AS (
  SELECT user_id, plan, status, payment_method FROM subscriptions
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY dt_current_timestamp DESC, id DESC) = 1
),
held AS (
  SELECT user_id, count(DISTINCT credit_card_number) AS cards,
         max(CASE WHEN regexp_full_match(credit_card_expiry_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(credit_card_expiry_date AS DATE) END) AS last_expiry
  FROM credit_cards GROUP BY user_id
)
SELECT s.user_id, plan,
       CAST(coalesce(map {'Basic': 6, 'Bronze': 8, 'Business': 10, 'Diamond': 14, 'Essential': 9, 'Gold': 25, 'Platinum': 9, 'Premium': 13,
                          'Professional': 17, 'Silver': 11, 'Standard': 13, 'Starter': 5, 'Student': 2}[plan], 0) AS DECIMAL(4, 2)) AS price,
       coalesce(cards, 0) AS cards, last_expiry
FROM subscribed s LEFT JOIN held h ON h.user_id = s.user_id
WHERE status = 'Active' AND payment_method = 'Credit card' AND (last_expiry IS NULL OR last_expiry < (SELECT b FROM day))
