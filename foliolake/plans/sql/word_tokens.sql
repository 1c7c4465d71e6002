SELECT paper_id, processed_timestamp, regexp_extract_all(full_text, ${word_pattern}) AS words FROM papers
