-- What is wrong with vector_string; null if it is usable.
CASE WHEN coalesce(vector_string, '') = '' THEN 'missing'
     WHEN NOT list_bool_and(list_transform(
         string_split(vector_string, ','),
         lambda piece: regexp_full_match(piece, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
             AND coalesce(isfinite(TRY_CAST(piece AS DOUBLE)), false)
     )) THEN 'not_numeric'
     WHEN len(string_split(vector_string, ',')) <> 32 THEN 'wrong_dimension'
     WHEN list_bool_and(list_transform(string_split(vector_string, ','), lambda piece: TRY_CAST(piece AS DOUBLE) = 0))
         THEN 'zero'
END
