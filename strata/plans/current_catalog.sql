SELECT id, name, url, fetched_at FROM _newest_roster
