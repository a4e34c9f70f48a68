WITH
-- include: clean_text
SELECT media_id, count(*) FILTER (WHERE text <> '') AS n_texts,
       coalesce(string_agg(CASE WHEN text <> '' THEN text END, ' ' ORDER BY frame_file), '') AS text
FROM cleaned_text GROUP BY media_id
