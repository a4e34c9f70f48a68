WITH
-- include: parsed_annotations
,
-- include: clean_text
,
-- include: tfidf_terms
SELECT term_idx, term, total_count, df, idf FROM vocabulary
