-- ERP receivables of the web-store customer with trimmed references.
SELECT regexp_replace(ADDEBR, '^\s+|\s+$', '', 'g') AS order_ref, ADDEBA AS amount,
       regexp_replace(ADREFN, '^\s+|\s+$', '', 'g') AS invoice_no
FROM erp_receivables WHERE ADSLD = 120
