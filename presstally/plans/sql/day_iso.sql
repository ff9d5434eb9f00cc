SELECT gkgrecordid, pubdate, strftime(published_at, '%Y-%m-%d') AS day FROM archive
