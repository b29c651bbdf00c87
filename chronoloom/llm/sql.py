"""DuckDB reference SQL for the corpus queries, covering the output columns that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

EMBEDDING_NEAR_DEDUP = """
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
          AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
    links AS (
        SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v)
        WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.93),
    reached AS (
        SELECT vec_id, vec_id AS other FROM embeddings
        UNION SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other)
    SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links, min(other) AS component_id,
           vec_id = min(other) AS kept
    FROM reached r GROUP BY vec_id"""

BASE_LICENSE_PHRASES = r"""
    WITH worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents),
    phrases(label, phrase) AS (
        VALUES ('mit', ['under', 'the', 'mit', 'license']), ('apache-2', ['apache', 'license', 'version', '2']),
               ('cc-by-nc', ['cc', 'by', 'nc'])),
    starts AS (
        SELECT doc_id, unnest(range(len(words))) AS place,
               unnest(list_transform(range(len(words)), lambda i: words[i + 1 : i + 4])) AS ahead
        FROM worded),
    places AS (SELECT doc_id, place, label FROM starts JOIN phrases ON ahead[1 : len(phrase)] = phrase)
    SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
           max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM worded LEFT JOIN places USING (doc_id) GROUP BY doc_id"""

BASE_QUALITY_COUNTS = rf"""
    WITH worded AS (
        SELECT doc_id, {_WORDS_SQL} AS words, len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
               list_filter(string_split(coalesce(text, ''), chr(10)),
                           lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents),
    windows AS (
        SELECT doc_id, unnest(range(len(words) - 7)) AS place,
               unnest(list_transform(range(len(words) - 7), lambda i: words[i + 1 : i + 8])) AS eight
        FROM worded),
    repeated AS (
        SELECT doc_id, count(DISTINCT word) AS n
        FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word
              FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM worded LEFT JOIN repeated USING (doc_id)"""

# Water-filling: cap the sources in the order they saturate and take the highest resulting words per unit of weight.
SOURCE_TARGETS = f"""
    WITH sized AS (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
               [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
        FROM sized GROUP BY source),
    levels AS (
        SELECT (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER capped, 0))
               / (sum(weight) OVER () - coalesce(sum(weight) OVER capped, 0)) AS level
        FROM sources
        WINDOW capped AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
    FROM sized d JOIN sources s ON d.source IS NOT DISTINCT FROM s.source"""
