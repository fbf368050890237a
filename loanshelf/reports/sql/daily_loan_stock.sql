WITH days AS (
    SELECT unnest(generate_series(min(date_taken_out), max(date_taken_out), INTERVAL 1 DAY))::DATE AS stock_date
    FROM loans
), spans AS (
    SELECT date_taken_out, due_date, coalesce(date_returned, 'infinity') AS back_on, count(*) AS n
    FROM loans
    GROUP BY ALL
)
SELECT
    stock_date,
    (SELECT count(*) FROM loans WHERE date_taken_out = stock_date) AS taken_out,
    (SELECT count(*) FROM loans WHERE date_returned = stock_date) AS brought_back,
    coalesce(sum(n), 0)::BIGINT AS loans_out,
    coalesce(sum(n) FILTER (due_date <= stock_date), 0)::BIGINT AS loans_overdue,
    (coalesce(sum(n * greatest(stock_date - due_date, 0)), 0)::BIGINT * 0.10)::DECIMAL(18, 2) AS accrued_fees
FROM days
LEFT JOIN spans ON spans.date_taken_out <= stock_date AND stock_date < back_on
GROUP BY stock_date
