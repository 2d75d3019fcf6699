-- Order-name requests: valid when at least one name remains and all start with '#'.
WITH r AS (
  SELECT line_no,
         list_filter(list_transform(string_split(coalesce(line, ''), ','),
                                    lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')), lambda p: p <> '') AS names
  FROM control_lists WHERE list_name = 'order_requests'
)
SELECT line_no,
       len(names) > 0 AND coalesce(list_bool_and(list_transform(names, lambda n: starts_with(n, '#'))), false) AS valid,
       CASE WHEN len(names) > 0 AND coalesce(list_bool_and(list_transform(names, lambda n: starts_with(n, '#'))), false)
            THEN array_to_string(names, ', ') END AS names
FROM r
