-- Orders the invoicing export picks as of the newest order creation, tagged 'Invoicing'.
WITH params AS (
  SELECT max(created_at::TIMESTAMPTZ) AS as_of,
         CAST(timezone('UTC', max(created_at::TIMESTAMPTZ)) AS DATE) AS run_date
  FROM store_orders
), cur AS (
  SELECT s.* FROM store_orders s, params p WHERE s.landed_at <= p.as_of
  QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY s.landed_at DESC) = 1
), holidays AS (
  SELECT DISTINCT try_strptime(regexp_replace(line, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE AS day
  FROM control_lists WHERE list_name = 'holidays'
)
SELECT c.id AS order_id, c.name, 'Invoicing' AS tag,
       CASE WHEN list_contains(c.tags, 'Invoicing') THEN c.tags
            ELSE list_append(c.tags, 'Invoicing') END AS tags_after
FROM cur c, params p
WHERE c.created_at::TIMESTAMPTZ > p.as_of - INTERVAL 6 DAY
  AND c.financial_status = 'PAID' AND c.fulfillment_status = 'UNFULFILLED'
  AND NOT coalesce(list_bool_or(list_transform(c.tags, lambda t: starts_with(t, 'reship'))), false)
  AND NOT coalesce(list_contains(c.tags, 'Invoicing'), false)
  AND p.run_date NOT IN (SELECT day FROM holidays WHERE day IS NOT NULL)
