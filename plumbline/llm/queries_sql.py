"""DuckDB SQL for the corpus reports that can be expressed in plain SQL."""

_WORDS = r"""
SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
FROM documents
"""


def _words_in_repeated_windows(window_size: int, partition_by: str) -> str:
    return f"""
    SELECT DISTINCT doc_id, unnest(range(start, start + {window_size})) AS place
    FROM (
        SELECT doc_id, unnest(starts) AS start,
               unnest([array_to_string(words[i : i + {window_size - 1}], ' ') FOR i IN starts]) AS run
        FROM (SELECT *, range(1, len(words) - {window_size - 2}) AS starts FROM texts)
    )
    QUALIFY count(*) OVER (PARTITION BY {partition_by}) > 1
    """


QUALITY_COUNTS = rf"""
WITH texts AS ({_WORDS}),
repeated AS ({_words_in_repeated_windows(3, "doc_id, run")}),
counted AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           (SELECT count(*) FROM repeated WHERE repeated.doc_id = texts.doc_id) AS n_repeat_words
    FROM texts
)
SELECT doc_id, n_words, word_chars, n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM counted
"""

REPEATED_PASSAGES_REPORT = f"""
WITH texts AS ({_WORDS}),
repeated AS ({_words_in_repeated_windows(35, "run")}),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM texts)
    ANTI JOIN repeated USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

URL_VERDICTS = """
WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rules.host) DESC, length(rules.path) DESC) = 1
"""
