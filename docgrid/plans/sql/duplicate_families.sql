WITH RECURSIVE links AS (
    SELECT DISTINCT a.doc_id, b.doc_id AS other FROM page_note_fields a JOIN page_note_fields b USING (nr_nota)
), reach (doc_id, origin) AS (
    SELECT DISTINCT doc_id, doc_id FROM page_note_fields
    UNION
    SELECT other, origin FROM reach JOIN links USING (doc_id) WHERE origin < other
), members AS (
    SELECT doc_id, min(origin) AS family_id FROM reach GROUP BY doc_id
)
SELECT doc_id, family_id, n_docs, n_notes
FROM members
JOIN (SELECT family_id, count(DISTINCT doc_id) AS n_docs, count(DISTINCT nr_nota) AS n_notes
      FROM members JOIN page_note_fields USING (doc_id) GROUP BY family_id) USING (family_id)
