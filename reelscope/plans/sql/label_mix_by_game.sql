WITH
-- include: parsed_annotations
SELECT v.game, o.label, count(*) AS n, sum((o.end_ms - o.start_ms) / 1000.0) AS seconds,
       count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY v.game) AS share
FROM ok_annotations o JOIN videos v ON v.media_id = o.media_id
GROUP BY v.game, o.label
