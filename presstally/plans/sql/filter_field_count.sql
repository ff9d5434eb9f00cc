SELECT file_name, line_no, line_text FROM segment_text WHERE len(fields) = 27
