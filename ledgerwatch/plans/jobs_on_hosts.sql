-- Distinct hosts of each job matching the default pattern, NULL host when none.
WITH pairs AS (
  SELECT DISTINCT a.job, n.host FROM allocs a JOIN nodes n ON n.node_id = a.node_id WHERE a.status = 'running'
)
SELECT j.job, p.host FROM jobs j LEFT JOIN pairs p ON p.job = j.job
WHERE regexp_matches(j.job, 'continuous-')
