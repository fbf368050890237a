WITH keyed (table_name, row_key, content) AS (
    SELECT 'members', member_id, t::VARCHAR FROM members t
    UNION ALL SELECT 'archived_members', member_id, t::VARCHAR FROM archived_members t
    UNION ALL SELECT 'all_members', member_id, t::VARCHAR FROM (FROM members UNION ALL FROM archived_members) t
    UNION ALL SELECT 'catalog_items', item_id, t::VARCHAR FROM catalog_items t
    UNION ALL SELECT 'loans', loan_id, t::VARCHAR FROM loans t
    UNION ALL SELECT 'overdue_fines', overdue_fine_id, t::VARCHAR FROM overdue_fines t
    UNION ALL SELECT 'repayments', repayment_id, t::VARCHAR FROM repayments t
    UNION ALL SELECT 'item_requests', seq, t::VARCHAR FROM item_requests t
    UNION ALL SELECT 'member_requests', seq, t::VARCHAR FROM member_requests t
    UNION ALL SELECT 'checkout_requests', seq, t::VARCHAR FROM checkout_requests t
    UNION ALL SELECT 'return_requests', seq, t::VARCHAR FROM return_requests t
    UNION ALL SELECT 'payment_requests', seq, t::VARCHAR FROM payment_requests t
)
SELECT table_name, row_key, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM keyed
GROUP BY table_name, row_key
HAVING count(*) > 1 OR row_key IS NULL
