-- Billed sales, commission and tax per month and country.
SELECT substring(order_date, 1, 7) AS month,
       CASE WHEN country IS NULL OR trim(country) = '' THEN 'UNKNOWN' ELSE upper(trim(country)) END AS country,
       count(*) AS records, CAST(sum(amount) AS DECIMAL(30,2)) AS amount,
       CAST(sum(commission) AS DECIMAL(30,2)) AS commission, CAST(sum(tax) AS DECIMAL(30,2)) AS tax
FROM billing GROUP BY ALL
