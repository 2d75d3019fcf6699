-- Variants whose SKU cannot take part in style-colour cost matching.
WITH v AS (SELECT DISTINCT variant_id, sku FROM variants), p AS (
  SELECT variant_id, sku,
         CASE WHEN sku IS NULL OR sku = '' THEN 'missing'
              WHEN sku <> regexp_replace(sku, '^\s+|\s+$', '', 'g') THEN 'white_space'
              WHEN len(string_split(sku, '-')) < 3 THEN 'too_few_parts' END AS problem
  FROM v
)
SELECT variant_id, sku, problem FROM p WHERE problem IS NOT NULL
