-- uses: ods_order_load
WITH operands AS (
    SELECT
        line_seq, quantity::DOUBLE AS q, price::DOUBLE AS p, tax_amount::DOUBLE AS tax,
        system_discount_amount::DOUBLE AS discount, logistics_amount::DOUBLE AS logistics
    FROM ods_order_load
)
SELECT
    line_seq,
    p * q AS gross,
    (gross - discount) + tax AS net,
    CASE
        WHEN q != 0 THEN tax / q
        WHEN q = 0 AND tax < 0 THEN '-inf'::DOUBLE
        WHEN q = 0 AND tax >= 0 THEN 'inf'::DOUBLE
    END AS unit_tax,
    q + 3 * floor(q / -3) AS q_mod,
    pow(p, 2) AS p_square,
    CASE WHEN p < 0 THEN 'nan'::DOUBLE ELSE pow(p, 1 / 3) END AS p_root,
    CASE WHEN p < 0 THEN 'nan'::DOUBLE ELSE sqrt(p) END AS p_sqrt,
    CASE WHEN p < 0 THEN 'nan'::DOUBLE WHEN p = 0 THEN '-inf'::DOUBLE ELSE ln(p) END AS p_log,
    abs(gross) AS gross_abs,
    sign(gross)::DOUBLE AS gross_sign,
    exp(-abs(q)) AS decay,
    tax + logistics + p AS amount_sum,
    p * pi() * ((1 + sqrt(5)) / 2) AS scaled
FROM operands
