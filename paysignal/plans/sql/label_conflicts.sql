-- Relationship-months whose reviews disagree.
SELECT sender_id, receiver_id, year_month,
       count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 0) AS negatives,
       list_sort(list(DISTINCT label_source)) AS sources,
       max(reviewed_at) AS last_reviewed_at
FROM abuse_labels
WHERE label IS NOT NULL
GROUP BY sender_id, receiver_id, year_month
HAVING count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0
