-- One row per document and model feature.
SELECT doc_id, is_fraud, unnest(range(len(names))) AS place, unnest(names) AS feature, unnest(numbers) AS value
FROM (
    SELECT doc_id, is_fraud,
        [UNPACK(alias(COLUMNS('amount|count|edges|degree|time_|cycle|lapping|density|chain')))] AS names,
        [UNPACK(COLUMNS('amount|count|edges|degree|time_|cycle|lapping|density|chain')::DOUBLE)] AS numbers
    FROM build_feature_table
)
