-- Jobs whose name contains a match of the default pattern.
SELECT job FROM jobs WHERE regexp_matches(job, 'backfill-')
