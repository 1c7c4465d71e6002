WITH daily AS (
    SELECT if(len(segments) > 2, segments[1] || '/' || segments[2], '') AS zone,
           timezone('UTC', created_at)::DATE AS created_date,
           count(*) AS objects,
           count(*) FILTER (size_bytes < 1048576) AS small_objects,
           sum(size_bytes)::BIGINT AS bytes_added
    FROM (SELECT *, string_split(object_key, '/') AS segments FROM lake_objects)
    GROUP BY ALL
)
SELECT *, (sum(bytes_added) OVER (PARTITION BY zone ORDER BY created_date))::BIGINT AS bytes_to_date FROM daily
