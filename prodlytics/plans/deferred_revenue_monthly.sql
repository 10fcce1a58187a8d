-- Paid orders spread over their term, in whole cents, for every month and type.
WITH o AS (SELECT id, any_value(type) AS type, any_value((amount * 100)::BIGINT) AS cents,
             any_value(CASE open_type WHEN 'month' THEN 30 WHEN 'year' THEN 365 ELSE 1 END) AS term,
             any_value(DATE '1970-01-01' + ((inputtime + 28800) // 86400)::INT) AS bought
           FROM sub_orders WHERE status = '20' AND pay_type = '1' AND amount IS NOT NULL GROUP BY id),
m AS (SELECT month::DATE AS month, last_day(month::DATE) AS stop
      FROM range(DATE '2023-12-01', DATE '2025-04-01', INTERVAL 1 MONTH) AS t(month)),
e AS (SELECT month, stop, o.*, greatest(least(stop - bought + 1, term), 0) AS p1,
        greatest(least(month - bought, term), 0) AS p0 FROM m, o),
r AS (SELECT *, (2 * cents * p1 + term) // (2 * term) AS e1, (2 * cents * p0 + term) // (2 * term) AS e0 FROM e)
SELECT month, type,
       (sum(CASE WHEN bought BETWEEN month AND stop THEN cents ELSE 0 END)::DECIMAL(20,0) * 0.01)::DECIMAL(20,2) AS billed,
       (sum(e1 - e0)::DECIMAL(20,0) * 0.01)::DECIMAL(20,2) AS earned,
       (sum(CASE WHEN bought <= stop THEN cents - e1 ELSE 0 END)::DECIMAL(20,0) * 0.01)::DECIMAL(20,2) AS deferred
FROM r GROUP BY ALL
