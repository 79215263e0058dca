-- Words present in both the marked list and the vocabulary, compared exactly.
WITH marked AS (SELECT DISTINCT unnest(from_json(body, '["VARCHAR"]')) AS word FROM word_lists WHERE list_name = 'marked'),
vocab AS (SELECT DISTINCT unnest(from_json(body, '["VARCHAR"]')) AS word FROM word_lists WHERE list_name = 'vocab'),
fw AS (SELECT word FROM marked WHERE word IS NOT NULL INTERSECT SELECT word FROM vocab),
x AS (SELECT 1)
SELECT word FROM fw
