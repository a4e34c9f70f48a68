-- Shared fragment: one document per annotation row (its video's joined text),
-- its lower-cased terms, and the chosen vocabulary.
-- Needs parsed_annotations and cleaned_text before it.
documents AS (
  SELECT a.ann_id, coalesce(t.text, '') AS text
  FROM parsed_annotations a
  LEFT JOIN (SELECT media_id,
                    coalesce(string_agg(CASE WHEN text <> '' THEN text END, ' ' ORDER BY frame_file), '') AS text
             FROM cleaned_text GROUP BY media_id) t
    ON t.media_id = a.stem
),
doc_terms AS (
  SELECT ann_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM documents
),
term_stats AS (
  SELECT term, count(*) AS total_count, count(DISTINCT ann_id) AS df FROM doc_terms GROUP BY term
),
vocabulary AS (
  SELECT row_number() OVER (ORDER BY term) - 1 AS term_idx, term, total_count, df,
         ln((1.0 + (SELECT count(*) FROM documents)) / (1.0 + df)) + 1 AS idf
  FROM (SELECT * FROM term_stats ORDER BY total_count DESC, term LIMIT 100)
)
