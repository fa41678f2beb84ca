-- Allocations and distinct nodes per job and status.
SELECT job, status, count(*) AS allocs, count(DISTINCT node_id) AS nodes FROM allocs GROUP BY job, status
