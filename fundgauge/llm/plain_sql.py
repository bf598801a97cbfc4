"""Reference DuckDB SQL that the tests use to validate the results of selected queries."""

EXACT_DEDUP = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY content ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256,
       max(chars) OVER (PARTITION BY content)
           >= sum(chars) OVER () // count(*) OVER () AS in_history
FROM normalised
"""

NEAR_DEDUP = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), overlaps_of AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY 1, 2
), links AS MATERIALIZED (
    SELECT one, other
    FROM overlaps_of JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n + b.n - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

PREFERENCE_FORMATTING = """
WITH answers AS (
    SELECT conv_id, max(turn, 2) AS last_two FROM conversations WHERE role = 'assistant' GROUP BY 1
), sided AS (
    SELECT conv_id, side, role, text || '<|im_end|>' || chr(10) AS body,
           '<|im_start|>' || role || chr(10) || body AS rendered,
           row_number() OVER (PARTITION BY conv_id, side ORDER BY turn) AS place
    FROM conversations LEFT JOIN answers USING (conv_id), (VALUES ('chosen'), ('rejected')) s(side)
    WHERE side = 'rejected' OR (turn >= last_two[2] AND turn < last_two[1]) IS NOT TRUE
), compared AS (
    SELECT *, count(*) OVER (PARTITION BY conv_id, place, rendered) = 2 AS agreed FROM sided
), parted AS (
    SELECT *, if(bool_and(agreed) OVER (PARTITION BY conv_id ORDER BY place), 'prompt', side) part
    FROM compared
    QUALIFY part != 'prompt' OR side = 'chosen'
), spanned AS (
    SELECT *, (sum(length(rendered)) OVER (PARTITION BY conv_id, part ORDER BY place))::BIGINT upto,
           {'start': upto - length(body), 'end': upto} AS span,
           if(role = 'assistant', part, NULL) AS trained
    FROM parted
)
SELECT conv_id, count(*) FILTER (part = 'prompt') AS shared_turns,
       string_agg(if(part = 'prompt', rendered, ''), '' ORDER BY place) AS prompt,
       string_agg(if(part = 'chosen', rendered, ''), '' ORDER BY place) AS chosen,
       string_agg(if(part = 'rejected', rendered, ''), '' ORDER BY place) AS rejected,
       coalesce(list(span ORDER BY place) FILTER (trained = 'chosen'), []) AS chosen_mask,
       coalesce(list(span ORDER BY place) FILTER (trained = 'rejected'), []) AS rejected_mask,
       len(chosen_mask) > 0 AND len(rejected_mask) > 0 AS usable
FROM spanned
GROUP BY conv_id
"""

EMBEDDING_DEDUP = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b ON len(a.vector) = len(b.vector) AND a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
), reachable AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT vec_id, other FROM reachable JOIN links ON one = reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
       min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reachable
GROUP BY vec_id
"""

VECTOR_COMPRESSION = """
WITH RECURSIVE finite AS MATERIALIZED (
    SELECT vec_id, label, row_number() OVER (ORDER BY vec_id) - 1 AS place,
           list_transform(embedding, lambda x: floor(4096 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), components AS MATERIALIZED (
    SELECT place, unnest(vector) AS x, generate_subscripts(vector, 1) - 1 AS axis,
           len(vector) // 8 AS width
    FROM finite
), codebooks AS (
    SELECT 0 AS pass, place AS entry, axis, axis // width AS part, x AS centre
    FROM components WHERE place < 16
    UNION ALL (
        WITH assigned AS (
            SELECT place, part, entry
            FROM components JOIN codebooks USING (axis)
            GROUP BY place, part, entry
            QUALIFY row_number() OVER (
                PARTITION BY place, part ORDER BY sum((x - centre) * (x - centre)), entry) = 1
        ), means AS (
            SELECT entry, axis, floor(sum(x) / count(*))::BIGINT AS mean
            FROM components JOIN assigned USING (place)
            WHERE axis // width = part
            GROUP BY entry, axis
        )
        SELECT pass + 1, entry, axis, part, coalesce(mean, centre)
        FROM codebooks LEFT JOIN means USING (entry, axis)
        WHERE pass < 6
    )
), nearest AS (
    SELECT place, part, entry, sum((x - centre) * (x - centre)) AS distance
    FROM components JOIN codebooks USING (axis)
    WHERE pass = 6
    GROUP BY place, part, entry
    QUALIFY row_number() OVER (PARTITION BY place, part ORDER BY distance, entry) = 1
)
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
       sum(distance)::BIGINT AS error,
       (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(centre::TEXT, ',' ORDER BY part, entry, axis))
        FROM codebooks WHERE pass = 6) AS codebooks_sha256
FROM nearest JOIN finite USING (place)
GROUP BY place, vec_id, label
"""

LEXICAL_SEARCH = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id, text FROM benchmark
), terms AS MATERIALIZED (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT doc_id, term, count(*) AS tf,
           sum(count(*)) OVER (PARTITION BY doc_id) AS length,
           count(*) OVER (PARTITION BY term) AS df,
           count(DISTINCT doc_id) OVER () AS documents,
           sum(count(*)) OVER () AS total_length
    FROM terms WHERE doc_id IS NOT NULL
    GROUP BY doc_id, term
), scores AS (
    SELECT item_id, doc_id,
           sum(floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT * (1000000000 * tf
               // (1000 * tf + 8 * (10 + 90 * length * documents // total_length)))
           )::BIGINT AS score
    FROM (SELECT DISTINCT item_id, term FROM terms WHERE doc_id IS NULL) JOIN postings USING (term)
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""
