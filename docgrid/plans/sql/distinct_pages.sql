SELECT DISTINCT doc_id, page, coalesce(text, '') AS text FROM page_texts
