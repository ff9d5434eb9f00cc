SELECT line_text FROM segment_text
