SELECT doc_id, max(chain_length) AS max_chain_length, count(*) AS chain_count,
    min(total_seconds) AS min_chain_seconds
FROM (SELECT *, unnest(chain_docs) AS doc_id FROM rapid_chains)
GROUP BY doc_id
