WITH
-- include: parsed_annotations
,
-- include: clean_text
, texts AS (
  SELECT media_id, coalesce(string_agg(CASE WHEN text <> '' THEN text END, ' ' ORDER BY frame_file), '') AS text
  FROM cleaned_text GROUP BY media_id
)
SELECT a.ann_id, a.video_name, a.start_time, a.end_time, a.label, coalesce(t.text, '') AS ocr_text
FROM parsed_annotations a LEFT JOIN texts t ON t.media_id = a.stem
