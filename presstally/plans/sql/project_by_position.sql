SELECT file_name, line_no, pubdate, allnames FROM strict_records
