-- rejected responses
SELECT source, year, status, fetched_at, body FROM api_responses WHERE status IS NULL OR status <> 200
