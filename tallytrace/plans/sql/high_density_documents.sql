SELECT doc_id, density_1min, density_5min FROM transaction_density WHERE high_density
