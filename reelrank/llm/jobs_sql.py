"""Brute-force DuckDB reference queries for the corpus jobs. Rows sharing an id must have the same content."""

from string import ascii_lowercase, ascii_uppercase

_SHINGLE_WORDS_SQL = r"regexp_extract_all(lower(text), '\S+')"
_BENCHMARK_WORDS_SQL = rf"""
    regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

# Connected components over ``nodes`` and ``links``: label each node with its lowest reachable id.
_COMPONENTS_CTE = """
    reached(id, root) AS (
        SELECT id, id FROM nodes UNION SELECT other_id, root FROM reached JOIN links USING (id)),
    components AS (SELECT id, min(root) AS lowest FROM reached GROUP BY id)"""


def _word_ngrams_sql(table: str, key: str, words_sql: str, width: int) -> str:
    """Build a query for the n-gram (``run``) of up to ``width`` words starting at each word of a text."""
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER in_text" for offset in range(width)
    )
    return f"""
        SELECT {key}, place, word, concat_ws(' ', {lead_exprs}) AS run,
               least(n_words, {width}) AS width,
               place <= greatest(n_words - {width} + 1, 1) AS is_whole
        FROM (SELECT {key}, len(words) AS n_words, unnest(words) AS word,
                     generate_subscripts(words, 1) AS place
              FROM (SELECT DISTINCT {key}, {words_sql} AS words FROM {table}))
        WINDOW in_text AS (PARTITION BY {key} ORDER BY place)"""


RENDER_CONVERSATIONS = r"""
    WITH turns AS (
        SELECT *, md5(concat_ws(':', length(role), role, text)) AS digest,
               if(count(*) OVER (PARTITION BY conv_id) > 4096,
                  coalesce(turn, 9223372036854775807) // 4096, 0) AS block,
               regexp_replace(role || chr(10) || text, '<\|im_(start|end)\|>', ' ', 'g') AS body
        FROM (SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role,
                     coalesce(text, '') AS text
              FROM conversations WHERE conv_id IS NOT NULL)),
    placed AS (
        SELECT *, (rank() OVER (PARTITION BY conv_id, block ORDER BY turn NULLS LAST) - 1
                   + (count(*) OVER (PARTITION BY conv_id, turn)
                      * ('0x' || digest[:8])::BIGINT >> 32)) // 4096 AS piece
        FROM turns),
    logs AS (
        SELECT conv_id, count(*) AS n_turns,
               string_agg(digest, '' ORDER BY turn NULLS LAST, digest) AS digests
        FROM turns GROUP BY conv_id),
    maximal AS (
        SELECT min(conv_id) AS conv_id, n_turns, count(*) AS n_copies
        FROM logs AS own
        WHERE NOT EXISTS (
            FROM logs WHERE n_turns > own.n_turns AND starts_with(digests, own.digests))
        GROUP BY digests, n_turns)
    SELECT conv_id, n_turns, n_copies,
           (row_number() OVER (PARTITION BY conv_id ORDER BY block, piece) - 1)::INTEGER AS part,
           string_agg('<|im_start|>' || body || '<|im_end|>' || chr(10), ''
                      ORDER BY turn NULLS LAST, digest) AS text
    FROM placed JOIN maximal USING (conv_id)
    GROUP BY conv_id, block, piece, n_turns, n_copies"""

GROUP_NEAR_DUPLICATES = f"""
    WITH RECURSIVE shingles AS ({_word_ngrams_sql("documents", "doc_id", _SHINGLE_WORDS_SQL, 5)}),
    bags AS (
        SELECT doc_id, run, count(*) AS weight, sum(count(*)) OVER (PARTITION BY doc_id) AS size
        FROM shingles WHERE is_whole GROUP BY doc_id, run),
    pairs AS (
        SELECT a.doc_id AS id, b.doc_id AS other_id, a.size + b.size AS sizes,
               sum(least(a.weight, b.weight)) AS overlap
        FROM bags a JOIN bags b USING (run) GROUP BY ALL),
    links AS (FROM pairs WHERE overlap / (sizes - overlap) >= 0.8),
    nodes AS (SELECT doc_id AS id FROM documents WHERE doc_id IS NOT NULL),
    {_COMPONENTS_CTE}
    SELECT id AS doc_id, lowest AS group_id, id = lowest AS kept FROM components"""

REPORT_CONTAMINATION = f"""
    WITH passages AS ({_word_ngrams_sql("documents", "doc_id", _BENCHMARK_WORDS_SQL, 10)}),
    windows AS ({_word_ngrams_sql("benchmark", "item_id", _BENCHMARK_WORDS_SQL, 10)}),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(p.place, p.place + w.width)) AS place
        FROM passages p JOIN windows w USING (word)
        WHERE w.is_whole AND starts_with(p.run || ' ', w.run || ' ')),
    sizes AS (SELECT DISTINCT doc_id, len({_BENCHMARK_WORDS_SQL}) AS n_words FROM documents)
    SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           count(place) > 0 AS contaminated
    FROM sizes LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

GROUP_SIMILAR_EMBEDDINGS = f"""
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT DISTINCT vec_id, label, len(embedding) AS size, embedding::DOUBLE[] AS vector
        FROM embeddings
        WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
          AND list_bool_or([x <> 0 FOR x IN embedding])),
    links AS (
        SELECT a.vec_id AS id, b.vec_id AS other_id
        FROM usable a JOIN usable b USING (label, size)
        WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98),
    nodes AS (SELECT vec_id AS id FROM embeddings WHERE vec_id IS NOT NULL),
    {_COMPONENTS_CTE}
    SELECT id AS vec_id, count(other_id) AS n_links, lowest AS component_id, id = lowest AS kept
    FROM components LEFT JOIN links USING (id) GROUP BY id, lowest"""
