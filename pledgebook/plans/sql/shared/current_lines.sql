-- Each line's latest delivery, once.
-- uses: lines
SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY delivered_at DESC) = 1
