-- Linked notices that no ledger row names.
SELECT 'https://notices.example' || href AS url FROM extract_document_links
EXCEPT
SELECT url FROM ledger
