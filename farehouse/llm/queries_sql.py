"""DuckDB equivalents of the ``queries`` expressible in plain SQL. Each table must be a view of the same name."""

QUALITY_VERDICTS = r"""
    WITH texts AS MATERIALIZED (
        SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
               [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM documents),
    repeated AS (
        SELECT doc_id, start
        FROM (SELECT doc_id, unnest(range(len(words) - 2)) AS start,
                     unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three FROM texts)
        WHERE start IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, one, two, three) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT start + step) AS words_covered FROM repeated, range(3) steps(step) GROUP BY 1),
    measured AS (
        SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
               len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
               len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(words_covered, 0) AS n_repeat_words,
               len(lines) AS n_lines, len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
               len(regexp_extract_all(body, '[0-9]')) AS n_digits
        FROM texts LEFT JOIN covered USING (doc_id)),
    judged AS (
        SELECT *, (n_words < 50)::BIGINT + 2 * (2 * n_repeat_words > n_words)::INT
                  + 4 * (10 * n_symbols > n_words)::INT + 8 * (2 * n_dup_lines > n_lines)::INT
                  + 16 * (word_chars < 2 * n_words)::INT + 32 * (word_chars > 15 * n_words)::INT
                  + 64 * (5 * n_capitals > 2 * word_chars)::INT + 128 * (2 * n_digits > word_chars)::INT AS failure_bits
        FROM measured)
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failure_bits % 4 > 0 AS base_failed,
           failure_bits = 0 AS kept, failure_bits, 'v3' AS policy
    FROM judged"""

_WORDS = r"""
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                       '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
    WITH texts AS MATERIALIZED (SELECT doc_id, {_WORDS} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
    windows AS MATERIALIZED (
        SELECT item, size, unnest([words[n + 1 : n + size] FOR n IN range(len(words) - size + 1)]) AS phrase
        FROM items WHERE size > 0),
    ahead AS (
        SELECT doc_id, start,
               list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)),
    stretches AS (SELECT doc_id, start, words[1:size] AS phrase FROM ahead, (SELECT DISTINCT size FROM windows)),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item)) AS found
        FROM (SELECT doc_id, item, unnest(range(start, start + size)) AS place
              FROM stretches JOIN windows USING (phrase))
        GROUP BY 1)
    SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
           sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)"""
