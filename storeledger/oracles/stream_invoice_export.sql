-- Incremental invoicing export over one batch: each order's earliest qualifying landing, tagged.
WITH holidays AS (
  SELECT DISTINCT try_strptime(regexp_replace(line, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE AS day
  FROM control_lists WHERE list_name = 'holidays'
), q AS (
  SELECT * FROM store_orders s
  WHERE s.created_at::TIMESTAMPTZ > s.landed_at - INTERVAL 6 DAY
    AND s.financial_status = 'PAID' AND s.fulfillment_status = 'UNFULFILLED'
    AND NOT coalesce(list_bool_or(list_transform(s.tags, lambda t: starts_with(t, 'reship'))), false)
    AND NOT coalesce(list_contains(s.tags, 'Invoicing'), false)
    AND CAST(timezone('UTC', s.landed_at) AS DATE) NOT IN (SELECT day FROM holidays WHERE day IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY s.landed_at) = 1
)
SELECT id AS order_id, name, 'Invoicing' AS tag, list_append(tags, 'Invoicing') AS tags_after FROM q
