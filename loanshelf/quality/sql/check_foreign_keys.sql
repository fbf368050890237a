SELECT 'catalog_items' AS table_name, 'item_type_id' AS column_name, item_id AS row_key, item_type_id AS missing_id
FROM catalog_items WHERE item_type_id NOT BETWEEN 1 AND 4
UNION ALL SELECT 'catalog_items', 'item_status_id', item_id, item_status_id
FROM catalog_items WHERE item_status_id NOT BETWEEN 1 AND 4
UNION ALL SELECT 'loans', 'member_id', loan_id, member_id
FROM loans ANTI JOIN members USING (member_id)
UNION ALL SELECT 'loans', 'item_id', loan_id, item_id
FROM loans ANTI JOIN catalog_items USING (item_id)
UNION ALL SELECT 'overdue_fines', 'loan_id', overdue_fine_id, loan_id
FROM overdue_fines ANTI JOIN loans USING (loan_id)
UNION ALL SELECT 'overdue_fines', 'member_id', overdue_fine_id, member_id
FROM overdue_fines ANTI JOIN members USING (member_id)
UNION ALL SELECT 'repayments', 'member_id', repayment_id, member_id
FROM repayments ANTI JOIN members USING (member_id)
UNION ALL SELECT 'repayments', 'overdue_fine_id', repayment_id, overdue_fine_id
FROM repayments ANTI JOIN overdue_fines USING (overdue_fine_id)
UNION ALL SELECT 'repayments', 'repayment_method_id', repayment_id, repayment_method_id
FROM repayments WHERE repayment_method_id NOT IN (1, 2)
