-- Unit cost per inventory item from unfinished sheet rows; the last row wins.
WITH keyed AS (
  SELECT sheet, row_no, COST,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(STYLE, '^\s+|\s+$', '', 'g'), '^W', ''), 'W$', ''), 'WC$', '') AS s0,
         regexp_replace(CLRCDE, '^\s+|\s+$', '', 'g') AS c0,
         coalesce(regexp_replace(DIM, '^\s+|\s+$', '', 'g'), '') AS dim
  FROM cost_sheet
  WHERE regexp_replace(STYLE, '^\s+|\s+$', '', 'g') <> '' AND regexp_replace(CLRCDE, '^\s+|\s+$', '', 'g') <> ''
), k AS (
  SELECT sheet, row_no, COST, dim,
         CASE WHEN regexp_matches(s0, '-[12]F$') THEN regexp_replace(s0, '-[12]F$', '-5')
              ELSE regexp_replace(s0, '-[12]$', '') END
         || '-' || CASE WHEN length(c0) < 3 THEN lpad(c0, 3, '0') ELSE c0 END AS key
  FROM keyed
), valid AS (
  SELECT sheet, row_no, key, dim,
         TRY_CAST(regexp_replace(COST, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) AS cost,
         regexp_replace(COST, '^\s+|\s+$', '', 'g') AS cost_text
  FROM k
  WHERE regexp_full_match(regexp_replace(COST, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
), done AS (
  SELECT DISTINCT regexp_replace(split_part(t, ',', 1), '^\s+|\s+$', '', 'g') || '-' ||
         regexp_replace(substr(t, instr(t, ',') + 1), '^\s+|\s+$', '', 'g') AS key
  FROM (SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM control_lists WHERE list_name = 'cost_progress')
  WHERE t <> '' AND contains(t, ',')
), todo AS (
  SELECT * FROM valid WHERE key NOT IN (SELECT key FROM done)
), cat AS (SELECT DISTINCT * FROM variants), matches AS (
  SELECT t.*, c.variant_id, c.inventory_item_id
  FROM todo t JOIN cat c
    ON starts_with(c.sku, t.key || '-')
   AND len(string_split(c.sku, '-')) >= 3
   AND ends_with(string_split(c.sku, '-')[-1], t.dim)
)
SELECT inventory_item_id, cost, key, sheet, row_no FROM matches
QUALIFY row_number() OVER (PARTITION BY inventory_item_id ORDER BY sheet DESC, row_no DESC) = 1
