-- Rows whose class is known when NULL significance gives a NULL class.
SELECT id, updated, sig,
       CASE WHEN sig < 100 THEN 'Low' WHEN sig < 500 THEN 'Moderate' ELSE 'High' END AS sig_class
FROM event_log WHERE sig IS NOT NULL
