-- The historical features of the QA extracts.
-- uses: features_from_files
SELECT * EXCLUDE (file_kind) FROM features_from_files WHERE file_kind = 'qa'
