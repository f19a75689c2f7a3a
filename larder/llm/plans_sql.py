"""DuckDB reference queries for the corpus plan outputs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_WHITESPACE_DELIMITED_WORD = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def _build_ngrams_sql(table: str, key_col: str, width_sql: str) -> str:
    """Build a subquery that returns each n-gram (`run`) of `words` and its 1-based `start`."""
    return f"""(
        WITH numbered AS (
            SELECT {key_col}, row_number() OVER () AS row, words, {width_sql} AS width FROM {table})
        SELECT {key_col}, width, start, array_to_string(list(word) OVER ahead, ' ') AS run
        FROM (SELECT {key_col}, row, width, unnest(words) word, generate_subscripts(words, 1) AS start
              FROM numbered WHERE width > 0)
        WINDOW ahead AS (
            PARTITION BY row, width ORDER BY start ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)
        QUALIFY count(*) OVER ahead = width)"""


BENCHMARK_OVERLAP = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_ALPHANUMERIC_WORD}') AS words FROM documents),
items AS (
    SELECT CAST(item_id AS VARCHAR) AS item,
           regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_ALPHANUMERIC_WORD}') AS words
    FROM benchmark),
windows AS {_build_ngrams_sql("items", "item", "least(len(words), 10)")},
hits AS (
    SELECT doc_id, item, unnest(range(found.start, found.start + found.width)) AS place
    FROM {_build_ngrams_sql("texts", "doc_id", "unnest((SELECT list(DISTINCT width) FROM windows))")} found
    JOIN windows USING (run))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_WHITESPACE_DELIMITED_WORD}') AS words FROM documents),
shingles AS (SELECT DISTINCT doc_id, run FROM {_build_ngrams_sql("texts", "doc_id", "least(len(words), 3)")}),
sizes AS (
    SELECT doc_id, count(run) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (run) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)),
reached AS (
    SELECT doc_id, doc_id AS goal FROM texts
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = goal)
SELECT doc_id, n_shingles, min(goal) AS component_id, min(goal) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles"""

# The quality rule columns that do not depend on calibration.
BASE_QUALITY_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{_WHITESPACE_DELIMITED_WORD}') AS words,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '{_WHITESPACE_DELIMITED_WORD}')) AS lines
    FROM documents),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place
          FROM (FROM {_build_ngrams_sql("texts", "doc_id", "5")}
                QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)"""

# The digest is converted to Base32 in groups: five hex digits map to four Base32 digits.
ARCHIVED_RECORDS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages)
SELECT page_id, payload_bytes,
       array_to_string(list_transform(range(32), lambda place: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + (CAST('0x' || substr(digest, place // 4 * 5 + 1, 5) AS BIGINT)
                >> (15 - place % 4 * 5)) % 32]), '') AS payload_digest,
       if(page_id = response, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to, true AS digest_ok
FROM payloads"""
