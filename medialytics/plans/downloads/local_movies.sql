-- The movies with a file on local disk.
SELECT * FROM library_movies WHERE has_file AND starts_with(folder, '/data/media/')
