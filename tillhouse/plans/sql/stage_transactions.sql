SELECT * FROM accepted_posts
