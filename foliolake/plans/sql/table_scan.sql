SELECT * FROM papers
