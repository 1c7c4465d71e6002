SELECT paper_id, processed_timestamp, ${text_abstract} AS abstract FROM papers
