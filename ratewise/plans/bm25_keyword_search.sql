-- BM25 top five documents per benchmark passage, for DuckDB over benchmark and documents.
WITH doc_tokens AS (
    SELECT doc_id, unnest(list_filter(regexp_split_to_array(lower(text), '[^\p{L}\p{N}]+'), lambda t: t <> '')) AS term
    FROM documents
), tf AS (
    SELECT doc_id, term, count(*) AS f FROM doc_tokens GROUP BY ALL
), dl AS (
    SELECT d.doc_id, coalesce(n, 0) AS dl FROM documents d
    LEFT JOIN (SELECT doc_id, count(*) AS n FROM doc_tokens GROUP BY doc_id) USING (doc_id)
), stats AS (
    SELECT count(*) AS n_docs, avg(dl) AS avgdl FROM dl
), df AS (
    SELECT term, count(*) AS n_t FROM tf GROUP BY term
), q AS (
    SELECT DISTINCT item_id, unnest(list_filter(regexp_split_to_array(lower(text), '[^\p{L}\p{N}]+'), lambda t: t <> '')) AS term
    FROM benchmark
), scored AS (
    SELECT q.item_id, tf.doc_id,
           round(sum(ln(1 + (stats.n_docs - df.n_t + 0.5) / (df.n_t + 0.5)) * tf.f * 2.2
               / (tf.f + 1.2 * (0.25 + 0.75 * dl.dl / stats.avgdl))), 9) AS score
    FROM q JOIN tf USING (term) JOIN df USING (term) JOIN dl USING (doc_id), stats
    GROUP BY q.item_id, tf.doc_id
), ranked AS (
    SELECT item_id, doc_id, score, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank
    FROM scored WHERE score > 0
)
SELECT item_id, CAST(rank AS INTEGER) AS rank, doc_id, score FROM ranked WHERE rank <= 5
