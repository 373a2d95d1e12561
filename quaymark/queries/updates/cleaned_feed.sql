-- Every distinct feed message, cleaned.
WITH delivered AS (SELECT DISTINCT * FROM order_feed)
SELECT * EXCLUDE (raw), raw.feed_id, make_timestamp(epoch_us(raw.sent_at))::DATE AS sent_day
FROM {{cleaned_rows}}
