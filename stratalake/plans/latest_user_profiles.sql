-- Current profile per user: latest delivery wins, ties to the greatest uid.
SELECT user_id, uid, concat_ws(' ', first_name, last_name) AS full_name, email,
       address.city AS city, address.country AS country, employment.title AS job,
       dt_current_timestamp, count(*) OVER (PARTITION BY user_id) AS deliveries
FROM users
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY dt_current_timestamp DESC, uid DESC) = 1
