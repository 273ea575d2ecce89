SELECT sale_id, line_no FROM facts
