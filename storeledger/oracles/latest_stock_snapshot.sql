-- Lines of the newest on-hand drop.
SELECT file_name, file_time, line_no, line
FROM stock_feed WHERE file_time = (SELECT max(file_time) FROM stock_feed)
