SELECT * FROM $project_quotes WHERE NOT isnan(adj_close)
