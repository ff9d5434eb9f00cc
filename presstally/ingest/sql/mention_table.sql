SELECT gkgrecordid, sourcecommonname, day_key AS day, entry_no, name, char_offset FROM mention_rows
