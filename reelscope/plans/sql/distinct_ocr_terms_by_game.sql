WITH
-- include: clean_text
, terms AS (
  SELECT v.game, unnest(regexp_extract_all(lower(c.text), '[\p{L}\p{N}_]{2,}')) AS term
  FROM cleaned_text c JOIN videos v ON v.media_id = c.media_id
)
SELECT game, count(DISTINCT term) AS n_terms FROM terms GROUP BY game
