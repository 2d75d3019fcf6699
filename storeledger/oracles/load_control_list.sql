-- Clean distinct values of the hand-kept lists.
SELECT list_name, regexp_replace(line, '^\s+|\s+$', '', 'g') AS value, min(line_no) AS first_line_no
FROM control_lists
WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
GROUP BY 1, 2
