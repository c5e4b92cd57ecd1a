-- Every work order title with the jobs whose description holds all its words.
WITH titles AS (
  SELECT DISTINCT title, list_filter(regexp_split_to_array(lower(title), '\s+'), lambda x: x <> '') AS terms
  FROM work_orders
)
SELECT title, u.id, u.reported_at
FROM titles t JOIN unplanned u
  ON len(list_filter(t.terms, lambda x: NOT contains(lower(COALESCE(u.description, '')), x))) = 0
