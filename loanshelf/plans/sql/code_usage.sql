WITH codes (code_table, code, label) AS (
    SELECT 'item_types', unnest([1, 2, 3, 4]), unnest(['Book', 'Journal', 'DVD', 'Other Media'])
    UNION ALL SELECT 'item_statuses', unnest([1, 2, 3, 4]), unnest(['Available', 'On Loan', 'Overdue', 'Lost/Removed'])
    UNION ALL SELECT 'repayment_methods', unnest([1, 2]), unnest(['Cash', 'Card'])
), used (code_table, code) AS (
    SELECT 'item_types', item_type_id FROM catalog_items
    UNION ALL SELECT 'item_statuses', item_status_id FROM catalog_items
    UNION ALL SELECT 'repayment_methods', repayment_method_id FROM repayments
)
SELECT code_table, code, label, count(used.code) AS uses
FROM codes
LEFT JOIN used USING (code_table, code)
GROUP BY ALL
