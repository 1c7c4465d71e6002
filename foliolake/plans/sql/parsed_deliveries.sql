-- Every distinct delivery with the fields of its payload, and whether they make a valid span.
WITH documents AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM span_deliveries
), fields AS (
    SELECT * EXCLUDE (doc),
           coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
           CASE WHEN json_type(doc, '$.trace_id') = 'VARCHAR' THEN doc ->> '$.trace_id' END AS trace_id,
           CASE WHEN json_type(doc, '$.span_id') = 'VARCHAR' THEN doc ->> '$.span_id' END AS span_id,
           CASE WHEN json_type(doc, '$.parent_span_id') = 'VARCHAR' THEN doc ->> '$.parent_span_id' END
               AS parent_span_id,
           CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN doc ->> '$.name' END AS name,
           CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS status,
           CASE WHEN json_type(doc, '$.start_us') = 'UBIGINT' THEN TRY_CAST(doc ->> '$.start_us' AS BIGINT) END
               AS start_us,
           CASE WHEN json_type(doc, '$.end_us') = 'UBIGINT' THEN TRY_CAST(doc ->> '$.end_us' AS BIGINT) END AS end_us
    FROM documents
)
SELECT *, coalesce(trace_id <> '' AND span_id <> '' AND start_us <= end_us, false) AS is_valid FROM fields
