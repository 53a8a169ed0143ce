SELECT unnest(['csv', 'semicolon', 'tab', 'json_lines', 'json_array', 'parquet']) AS file_format,
       post_id, split, author_id, title, body
FROM posts
