SELECT share_code, min(captured_at) AS first_seen, max(captured_at) AS last_seen, count(DISTINCT payload_id) AS payloads
FROM feed_records
ANTI JOIN known_codes USING (share_code)
WHERE has_code
GROUP BY share_code
