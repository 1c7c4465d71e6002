WITH messages AS ${deciding_deliveries},
changes AS (
    SELECT publish_time AS instant, 1 AS change FROM messages
    UNION ALL
    SELECT greatest(publish_time, if(route = 'main', acked_at, delivered_at + INTERVAL 60 SECOND)), -1
    FROM messages
    WHERE route <> 'pending'
), per_minute AS (
    SELECT to_timestamp(floor(epoch_us(instant) / 60e6) * 60) AS minute_start,
           count(*) FILTER (change = 1) AS published, count(*) FILTER (change = -1) AS finished
    FROM changes
    GROUP BY 1
)
SELECT *, (sum(published - finished) OVER (ORDER BY minute_start))::BIGINT AS backlog FROM per_minute
