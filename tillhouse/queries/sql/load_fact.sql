SELECT * EXCLUDE (line_no) FROM facts
