SELECT object_key, size_bytes,
       CASE WHEN starts_with(object_key, 'spans/landing/') THEN created_at + INTERVAL 168 HOUR END AS expires_at,
       coalesce(expires_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00', false) AS expired
FROM lake_objects
