-- The plays table, which a round trip through tab-separated text must reproduce.
SELECT user_id, song_id, listen_count FROM plays
