SELECT doc_id, n_pages, status, n_rows FROM document_text JOIN check_row_widths USING (doc_id)
