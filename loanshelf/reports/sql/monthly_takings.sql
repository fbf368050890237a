WITH payments AS (SELECT date_trunc('month', repayment_date)::DATE AS month_start, * FROM repayments)
SELECT
    month_start,
    count(*) AS payments,
    sum(if(repayment_method_id = 1, amount_repaid, 0))::DECIMAL(18, 2) AS cash,
    sum(if(repayment_method_id = 2, amount_repaid, 0))::DECIMAL(18, 2) AS card,
    sum(if(repayment_method_id IN (1, 2), 0, amount_repaid))::DECIMAL(18, 2) AS other_methods,
    sum(least(amount_repaid, 0))::DECIMAL(18, 2) AS refunds,
    (sum(sum(amount_repaid)) OVER (PARTITION BY year(month_start) ORDER BY month_start))::DECIMAL(18, 2) AS year_to_date
FROM payments
GROUP BY month_start
