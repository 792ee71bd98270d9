SELECT id, url FROM pending_details ORDER BY id LIMIT 5
