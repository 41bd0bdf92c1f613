SELECT * FROM watch_log
