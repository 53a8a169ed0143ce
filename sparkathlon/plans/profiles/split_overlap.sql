WITH marked AS (
    SELECT split, author_id, author_id IN (SELECT author_id FROM posts WHERE split = 'train') AS is_shared,
           body IN (SELECT body FROM posts WHERE split = 'train') AS is_seen
    FROM posts
    WHERE split <> 'train'
)
SELECT split, count(*) AS post_count, count(DISTINCT author_id) AS authors,
       count(DISTINCT author_id) FILTER (is_shared) AS shared_authors, authors - shared_authors AS new_authors,
       count(*) FILTER (is_seen) AS seen_bodies, seen_bodies / post_count AS seen_share
FROM marked
GROUP BY split
