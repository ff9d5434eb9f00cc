SELECT gkgrecordid, pubdate, day_key AS day FROM archive
