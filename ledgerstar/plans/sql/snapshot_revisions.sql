SELECT report_date, metric, count(revision) AS matched_rows, count(*) - count(revision) AS added_rows,
    count(nullif(revision, 0)) AS revised_rows,
    sum(coalesce(revision, 0))::DECIMAL(30, 4) AS net_revision_million,
    max(abs(coalesce(revision, 0)))::DECIMAL(30, 4) AS largest_revision_million
FROM amount_revisions
GROUP BY ALL
