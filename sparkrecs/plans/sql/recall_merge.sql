-- One row per device and video: sorted distinct methods and best rating.
SELECT did, vid, list_sort(list_distinct(list(method))) AS methods, max(rating) AS best_rating
FROM vid_recall GROUP BY did, vid
