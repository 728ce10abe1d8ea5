-- Each line once for every entity that it names.
SELECT *, if(end_label = 'Vendor', entity, replace(source_file, '.csv', '') || '_' || entity) AS end_id
FROM (
    SELECT *, unnest(['Vendor', 'Account', 'Material']) AS end_label,
        unnest([vendor_id, gl_account_id, material_id]) AS entity
    FROM clean_lines
)
WHERE entity IS NOT NULL
