-- An empty staged table.
SELECT * FROM articles WHERE false
