SELECT * FROM dest_rows ANTI JOIN source_rows USING (row_key)
