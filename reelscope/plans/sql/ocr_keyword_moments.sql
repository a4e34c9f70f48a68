WITH
-- include: clean_text
,
-- include: ocr_keywords
SELECT media_id, frame_file, pts_ms, keyword FROM keyword_moments
