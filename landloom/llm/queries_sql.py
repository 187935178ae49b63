"""DuckDB SQL reference implementations of the text queries, over a `documents` view."""

from landloom.llm import quality

_SPLIT = r"""
    split AS (
        SELECT doc_id, coalesce(text, '') AS text,
            regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    placed AS (
        SELECT doc_id, len(words) AS total, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM split
    )"""


def _word_windows_sql(width: int) -> str:
    """Build a subquery of windows of up to `width` words (`phrase`) and their starts (`first`)."""
    return f"""(
        SELECT doc_id, total, place AS first, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
        ) AS phrase
        FROM placed
    )"""


NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE {_SPLIT},
    shingles AS (
        SELECT DISTINCT doc_id, translate(phrase,
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
        FROM {_word_windows_sql(4)} WHERE first <= greatest(total - 3, 1)
    ),
    sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
    shared AS (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ),
    links AS (
        SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
    ),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT doc_id, b FROM reached JOIN links ON other = a
    )
    SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id,
        min(other) = doc_id AS kept
    FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id"""

LINE_QUALITY = rf"""
    WITH {_SPLIT},
    windows AS (
        SELECT doc_id, first FROM {_word_windows_sql(8)} WHERE first <= total - 7
        QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
    ),
    repeats AS (
        SELECT doc_id, count(DISTINCT place) AS n
        FROM (SELECT doc_id, unnest(range(first, first + 8)) AS place FROM windows) GROUP BY doc_id
    ),
    lines AS (
        SELECT doc_id, line, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS own, len(own) AS n,
            len(list_filter(list_zip(own, own[2:]), lambda pair: pair[1] = pair[2])) AS echoes,
            len(regexp_extract_all(line, '{quality.MENU_SEPARATOR}')) AS bars,
            n > 0 AND (
                bars >= 2 AND n - bars <= 4 * (bars + 1)
                OR len(regexp_extract_all(line, '[#*$%&|<>]')) > greatest(2, 1e-1 * length(line))
                OR len(regexp_extract_all(line, '{quality.REPEATED_MARKS}')) > greatest(1, n / 4)
                OR echoes > greatest(3, 4e-1 * n)
                OR n <= 30 AND regexp_matches(lower(line), '{"|".join(quality.BOILERPLATE)}')
                OR n <= 9 AND NOT regexp_matches(line, $${quality.SENTENCE_END}$$)
            ) AS fails
        FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM split)
    ),
    cleaned AS (
        SELECT doc_id, count(*) FILTER (n > 0) - count(DISTINCT line) FILTER (n > 0) AS dups,
            sum(if(fails, length(line), 0)) / greatest(sum(length(line)), 1) AS lost_share,
            count(*) FILTER (fails) AS n_lines_removed,
            greatest(sum(if(fails, 0, length(line) + 1)) - 1, 0)::BIGINT AS cleaned_chars
        FROM lines GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, dups AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        NOT base_failed AND lost_share <= 0.4 AS kept, lost_share, n_lines_removed, cleaned_chars
    FROM split JOIN cleaned USING (doc_id) LEFT JOIN repeats USING (doc_id)"""

REPEATED_PASSAGE_REMOVAL = f"""
    WITH {_SPLIT},
    later AS (
        SELECT doc_id, first FROM {_word_windows_sql(50)} WHERE first <= total - 49
        QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
    ),
    gone AS (SELECT doc_id, unnest(range(first, first + 50)) AS place FROM later),
    kept AS (
        SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS joined
        FROM placed ANTI JOIN gone USING (doc_id, place) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
        sha256(coalesce(joined, '')) AS kept_sha256
    FROM split LEFT JOIN kept USING (doc_id)"""
