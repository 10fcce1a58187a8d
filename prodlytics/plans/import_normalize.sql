-- Order lines with code columns as text and control characters removed from text.
SELECT id, uid, product_id, CAST(type AS VARCHAR) AS type, replace(replace(replace(title, chr(10), ''), chr(13), ''), chr(1), '') AS title, amount,
       actual_amount, origin_amount, replace(replace(replace(order_no, chr(10), ''), chr(13), ''), chr(1), '') AS order_no, replace(replace(replace(trade_no, chr(10), ''), chr(13), ''), chr(1), '') AS trade_no,
       CAST(pay_type AS VARCHAR) AS pay_type, replace(replace(replace(inputtime, chr(10), ''), chr(13), ''), chr(1), '') AS inputtime
FROM order_lines
