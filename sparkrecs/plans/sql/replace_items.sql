-- Recall candidates with one replacement hop applied; best rating per device and video.
WITH m AS ({replacement_mapping})
SELECT r.did, coalesce(m.vid_to, r.vid) AS vid, max(r.rating) AS rating
FROM vid_recall r LEFT JOIN m ON m.vid_from = r.vid
WHERE r.rating IS NOT NULL GROUP BY 1, 2
