WITH RECURSIVE matches AS (
    SELECT true AS is_cycle, [start_doc, middle_doc, end_doc] AS docs, [cycle_vendor, middle_vendor] AS vendors
    FROM circular_payments
    UNION ALL SELECT false, [doc1, doc2], [vendor] FROM lapping_pairs
), links AS (
    SELECT DISTINCT doc_id, other FROM matches, unnest(docs) AS a(doc_id), unnest(docs) AS b(other)
), reachable AS (
    SELECT doc_id, other FROM links
    UNION SELECT r.doc_id, l.other FROM reachable r JOIN links l ON r.other = l.doc_id
), members AS (
    SELECT doc_id, min(other) AS case_id FROM reachable GROUP BY doc_id
), volumes AS (
    SELECT case_id, source_file, count(*) AS n_documents, min("timestamp") AS start_time,
        max("timestamp") AS end_time, sum(total_amount)::DECIMAL(28, 2) AS amount_sum
    FROM members JOIN document_nodes USING (doc_id) GROUP BY case_id, source_file
), patterns AS (
    SELECT case_id, count(*) FILTER (is_cycle) AS n_cycles, count(*) FILTER (NOT is_cycle) AS n_lapping_pairs,
        len(list_distinct(flatten(list(vendors)))) AS n_vendors
    FROM matches JOIN members ON docs[1] = doc_id GROUP BY case_id
)
SELECT * FROM volumes JOIN patterns USING (case_id)
