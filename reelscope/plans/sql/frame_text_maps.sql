WITH
-- include: clean_text
SELECT media_id, count(*) AS n, map(list(frame_file), list(text)) AS texts
FROM cleaned_text GROUP BY media_id
