SELECT line_no, source_file FROM purchases
