-- Every benchmark phrase is tried at every position of every document.
WITH texts AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents
        UNION ALL SELECT item_id, true, text FROM benchmark)),
phrases AS (
    SELECT id AS item_id, least(len(words), 10) AS width, unnest([
        array_to_string(words[i:i + 9], ' ')
        FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0),
places AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - width + 2)) AS place, unnest([
        array_to_string(words[i:i + width - 1], ' ')
        FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM phrases) WHERE NOT is_item),
hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word_no
        FROM places JOIN phrases USING (phrase))
    GROUP BY doc_id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.doc_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON id = hits.doc_id WHERE NOT is_item
