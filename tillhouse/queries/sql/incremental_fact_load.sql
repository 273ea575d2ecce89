SELECT * EXCLUDE (line_no) FROM added_facts
