WITH
-- include: parsed_annotations
SELECT ann_id, media_id, start_ms, end_ms, label, status FROM parsed_annotations
