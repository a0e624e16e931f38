"""DuckDB SQL reference implementations of selected corpus jobs, used by tests to verify results on small tables."""

_WORD = r"[^\x20\x09-\x0D]+"

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                    'abcdefghijklmnopqrstuvwxyz'), '{_WORD}') AS words
        FROM documents
    ),
    placed AS (
        SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
    ),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER four AS shingle FROM placed
        WINDOW four AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
        QUALIFY place <= greatest(size - 3, 1)
    ),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ),
    links AS (
        SELECT a, b
        FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
              FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
        JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)
    ),
    reached AS (
        SELECT doc_id, doc_id AS other FROM sizes
        UNION
        SELECT doc_id, b FROM reached JOIN links ON a = other
    )
    SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

BASE_QUALITY_COUNTS = f"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(text, '{_WORD}') AS words,
               len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
               [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '{_WORD}')] AS lines
        FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
    ),
    placed AS (
        SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
    ),
    passages AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER eight AS passage FROM placed
        WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
        QUALIFY place <= size - 7
    ),
    repeats AS (
        SELECT doc_id, count(DISTINCT place + step) AS repeated
        FROM (SELECT * FROM passages QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1), range(8) steps(step)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM split LEFT JOIN repeats USING (doc_id)
"""

NEAREST_NEIGHBOURS = """
    WITH coded AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS codes FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.codes, c.codes)::BIGINT AS score
        FROM coded q JOIN coded c ON q.vec_id != c.vec_id
        WHERE q.vec_id % 50 = 0
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 5
"""

FILL_IN_MIDDLE_SPLITS = """
    WITH drawn AS (
        SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
               [('0x' || substr(sha256('1:' || doc_id), place, 8))::BIGINT FOR place IN [1, 9, 17, 25]] AS draws
        FROM documents
    ),
    cut AS (
        SELECT *, least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
               greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
               CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
                    WHEN draws[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
               '<P>' || substr(whole, 1, low) AS opening, '<M>' || substr(whole, low + 1, high - low) AS middle,
               '<S>' || substr(whole, high + 1) AS closing
        FROM drawn
    )
    SELECT doc_id, n, form, if(form = 'plain', NULL, low) AS prefix_chars,
           if(form = 'plain', NULL, high - low) AS middle_chars,
           sha256(CASE form WHEN 'psm' THEN opening || closing || middle
                            WHEN 'spm' THEN closing || opening || middle ELSE whole END) AS output_sha256,
           sha256(whole) AS restored_sha256
    FROM cut
"""
