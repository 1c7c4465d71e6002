SELECT trace_id, count(DISTINCT span_id) AS spans,
       count(DISTINCT span_id) FILTER (status = 'error') AS error_spans,
       min(start_us) AS start_us, max(end_us) AS end_us, bool_or(parent_span_id IS NULL) AS has_root
FROM ${parsed_deliveries}
WHERE is_valid
GROUP BY trace_id
