-- The abstract of full_text.
CASE WHEN length(full_text) > 200 THEN left(full_text, 200) || '...' ELSE '' END
