SELECT file_name, line_no, to_json(fields)::VARCHAR AS fields FROM segment_text
