-- Web-store references with two or more ERP rows.
WITH w AS (
  SELECT regexp_replace(ADDEBR, '^\s+|\s+$', '', 'g') AS order_ref, ADDEBA,
         regexp_replace(ADREFN, '^\s+|\s+$', '', 'g') AS inv
  FROM erp_receivables WHERE ADSLD = 120
)
SELECT order_ref, count(*) AS rows,
       coalesce(list_sort(list_distinct(list(inv) FILTER (WHERE inv IS NOT NULL))), []::VARCHAR[]) AS invoice_numbers,
       CAST(coalesce(sum(ADDEBA), 0) AS DECIMAL(18,2)) AS total_amount
FROM w GROUP BY order_ref HAVING count(*) >= 2
