WITH spans AS (SELECT *, start_us + duration_us AS end_us FROM ${span_table_load}),
children AS (
    SELECT p.trace_id, p.span_id, greatest(c.start_us, p.start_us) AS opens, least(c.end_us, p.end_us) AS closes
    FROM spans p JOIN spans c ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id AND c.span_id <> p.span_id
),
changes AS (
    SELECT trace_id, span_id, moment, sum(change) AS change
    FROM (SELECT *, unnest([opens, closes]) AS moment, unnest([1, -1]) AS change FROM children WHERE opens < closes)
    GROUP BY ALL
),
stretches AS (
    SELECT trace_id, span_id, sum(change) OVER along AS running, lead(moment) OVER along - moment AS length
    FROM changes WINDOW along AS (PARTITION BY trace_id, span_id ORDER BY moment)
),
busy AS (SELECT trace_id, span_id, sum(length) AS children_us FROM stretches WHERE running > 0 GROUP BY ALL)
SELECT coalesce(publisher, '') AS publisher, coalesce(name, '') AS name, count(*) AS spans,
       count(*) FILTER (status = 'error') AS error_spans, sum(duration_us) / 1e6 AS total_seconds,
       sum(duration_us - coalesce(children_us, 0)) / 1e6 AS own_seconds,
       list(duration_us ORDER BY duration_us)[(95 * count(*) + 99) // 100] AS p95_us
FROM spans LEFT JOIN busy USING (trace_id, span_id)
GROUP BY 1, 2
