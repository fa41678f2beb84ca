-- Twenty most frequent stderr templates per job: colour codes removed, digit runs masked, edges trimmed.
WITH templated AS (
  SELECT a.job,
         regexp_replace(
           regexp_replace(regexp_replace(l.line, chr(27) || '\[[0-9;]*[A-Za-z]', '', 'g'), '[0-9]+', '<n>', 'g'),
           '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS template
  FROM task_logs l JOIN allocs a ON a.alloc_id = l.alloc_id
  WHERE l.stream = 'stderr'
),
counted AS (SELECT job, template, count(*) AS lines FROM templated WHERE template <> '' GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY job ORDER BY lines DESC, template) AS rank FROM counted)
SELECT job, CAST(rank AS INTEGER) AS rank, template, lines FROM ranked WHERE rank <= 20
