SELECT overdue_fine_id, (overdue_fine - amount_repaid)::DECIMAL(18, 2) AS balance FROM overdue_fines
