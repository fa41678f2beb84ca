-- ERROR findings of every recorded run, with the first and last run that hold each finding.
WITH present AS (
  SELECT checked_ms, check_name, chain, block_number, count(*) AS n FROM findings_history
  WHERE level = 'ERROR' GROUP BY ALL
)
SELECT epoch_ms(p.checked_ms) AS checked_at, p.check_name, p.chain, p.block_number,
       (SELECT sum(q.n) FROM present q WHERE q.checked_ms = p.checked_ms AND q.check_name = p.check_name AND q.chain = p.chain) AS errors,
       epoch_ms((SELECT min(q.checked_ms) FROM present q WHERE q.check_name = p.check_name AND q.chain = p.chain AND q.block_number IS NOT DISTINCT FROM p.block_number)) AS first_run,
       epoch_ms((SELECT max(q.checked_ms) FROM present q WHERE q.check_name = p.check_name AND q.chain = p.chain AND q.block_number IS NOT DISTINCT FROM p.block_number)) AS last_run
FROM present p
