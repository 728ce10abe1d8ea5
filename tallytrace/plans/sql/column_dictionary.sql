SELECT idx::INT AS idx,
    names.cells[idx + 1] AS german,
    translations.cells[idx + 1] AS english,
    CASE WHEN markers.cells[idx + 1] IN ('-1', '-1.0') THEN 'METADATA'
        WHEN markers.cells[idx + 1] IN ('1', '1.0') THEN 'Categorical'
        ELSE 'Numerical' END AS role
FROM (SELECT cells, unnest(range(len(cells))) AS idx FROM column_information WHERE row_no = 1) AS names
LEFT JOIN column_information AS translations ON translations.row_no = 2
LEFT JOIN column_information AS markers ON markers.row_no = 3
