WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
word_windows AS (
    SELECT doc_id, place, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS triple
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY lead(word, 2) OVER w IS NOT NULL
),
repeated_windows AS (
    SELECT * FROM word_windows QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
),
repeated_words AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered FROM repeated_windows)
    GROUP BY doc_id
),
judged_lines AS (
    SELECT *, regexp_matches(line, '[^\x20\x09-\x0D]') AS worded,
        len(regexp_extract_all(line, '\|| [>»›·•/] ')) AS separators,
        len(regexp_extract_all(line, '[#*$%&|<>{}~^]|[!?][!?]')) AS noise,
        CASE
            WHEN NOT worded THEN NULL
            WHEN separators >= 2 AND length(line) <= 25 * (separators + 1) THEN 'navigation'
            WHEN length(line) <= 25 AND regexp_full_match(lower(line),
                '\W*(home|menu|search|login|log in|sign in|sign up|next|previous|back to top|'
                || 'skip to content|read more|share|print|contact us|about us)\W*')
                THEN 'navigation'
            WHEN length(line) <= 200 AND regexp_matches(lower(line),
                'all rights reserved|privacy policy|terms of use|terms of service|cookie policy|'
                || 'uses cookies|use cookies|use of cookies|enable javascript|'
                || 'javascript is disabled|subscribe to our newsletter|click here|lorem ipsum')
                THEN 'boilerplate'
            WHEN NOT regexp_matches(line, '[.!?…؟।]["''”’»)\]]*([\x20\x09-\x0D]|$)|[。！？]')
                OR noise >= 3 AND 100 * noise > 8 * length(line) THEN 'punctuation'
        END AS fault
    FROM (
        SELECT doc_id, unnest(string_split(body, chr(10))) AS line,
            unnest(range(len(string_split(body, chr(10))))) AS place
        FROM texts
    )
),
line_totals AS (
    SELECT doc_id,
        count(*) FILTER (worded) - count(DISTINCT line) FILTER (worded) AS n_dup_lines,
        count(*) FILTER (fault = 'navigation') AS n_navigation_lines,
        count(*) FILTER (fault = 'boilerplate') AS n_boilerplate_lines,
        count(*) FILTER (fault = 'punctuation') AS n_punctuation_lines,
        sum(length(line)) AS line_chars,
        coalesce(sum(length(line)) FILTER (fault IS NOT NULL), 0)::BIGINT AS lost_chars,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (fault IS NULL), '') AS clean_text
    FROM judged_lines
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 100 * lost_chars <= 40 * line_chars AS kept,
    n_navigation_lines, n_boilerplate_lines, n_punctuation_lines, lost_chars, clean_text
FROM texts JOIN line_totals USING (doc_id) LEFT JOIN repeated_words USING (doc_id)
