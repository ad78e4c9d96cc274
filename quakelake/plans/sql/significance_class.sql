-- Significance band of every cleaned row; NULL significance is High.
SELECT id, updated, sig,
       CASE WHEN sig IS NULL THEN 'High' WHEN sig < 100 THEN 'Low' WHEN sig < 500 THEN 'Moderate' ELSE 'High' END AS sig_class
FROM event_log
