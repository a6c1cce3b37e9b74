-- Messages breaking the content rules, with reasons in rule order.
WITH msg AS (SELECT DISTINCT ON (report_id) * FROM station_reports ORDER BY report_id),
r AS (
  SELECT report_id, status, list_filter([
    CASE WHEN len(votes) <> 12 THEN 'votes_length' END,
    CASE WHEN coalesce(voters > registered, false) THEN 'voters_over_registered' END,
    CASE WHEN coalesce(status <> 'partial' AND (blank IS NULL OR invalid IS NULL OR expressed IS NULL), false) THEN 'missing_totals' END,
    CASE WHEN coalesce(status <> 'partial' AND expressed IS NOT NULL
                       AND expressed <> list_sum(list_transform(votes, lambda v: coalesce(v, 0))), false) THEN 'votes_sum' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM msg
)
SELECT * FROM r WHERE len(reasons) > 0
