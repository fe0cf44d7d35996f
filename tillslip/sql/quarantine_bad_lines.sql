SELECT 'receipt_docs' AS source_table, exported_at, doc, line_status AS reason
FROM receipt_classified WHERE line_status IN ('unparsable', 'missing_id')
UNION ALL
SELECT 'user_docs', exported_at, doc, line_status
FROM user_classified WHERE line_status IN ('unparsable', 'missing_id')
UNION ALL
SELECT 'brand_docs', exported_at, doc, line_status
FROM brand_classified WHERE line_status IN ('unparsable', 'missing_id')
