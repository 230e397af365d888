SELECT * FROM (${export_source_files})
