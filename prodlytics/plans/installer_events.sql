-- Installer runs with a token, by UTC day.
SELECT client_sign, product_id, downstate, installstate, token, CAST(date AS DATE) AS day
FROM installer_log WHERE token IS NOT NULL
