WITH RECURSIVE spans AS MATERIALIZED ${span_table_load},
reached AS (
    SELECT trace_id, span_id, if(parent_span_id IS NULL, 'rooted', 'orphaned') AS state,
           span_id AS top_span_id, 0 AS depth
    FROM spans AS child
    WHERE NOT EXISTS (
        SELECT 1 FROM spans AS parent WHERE parent.trace_id = child.trace_id AND parent.span_id = child.parent_span_id
    )
    UNION ALL
    SELECT child.trace_id, child.span_id, state, top_span_id, depth + 1
    FROM reached JOIN spans AS child ON child.trace_id = reached.trace_id AND child.parent_span_id = reached.span_id
)
SELECT trace_id, span_id, coalesce(state, 'cyclic') AS state, top_span_id, depth
FROM spans LEFT JOIN reached USING (trace_id, span_id)
