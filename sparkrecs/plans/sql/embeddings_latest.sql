-- One usable vector per video from its latest day with one; videos whose rows differ are left out.
WITH u AS ({usable_embeddings}),
l AS (SELECT *, max(day) OVER (PARTITION BY vid) AS md FROM u),
d AS (SELECT *, count(*) OVER (PARTITION BY vid) AS n FROM l WHERE day = md)
SELECT vid, category, embedding, day FROM d WHERE n = 1
