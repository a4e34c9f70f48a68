WITH
-- include: clean_text
SELECT media_id, frame_file, text, text = '' AS blank FROM cleaned_text
