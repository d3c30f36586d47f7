-- uses: ods_inventory_load
WITH operands AS (
    SELECT line_seq, stock / 100 AS x, if(x = 0, 'inf'::DOUBLE, 1 / x) AS inverse
    FROM ods_inventory_load
)
SELECT
    line_seq, x,
    sin(x) AS sin_x, cos(x) AS cos_x, tan(x) AS tan_x,
    if(abs(x) > 1, 'nan'::DOUBLE, asin(x)) AS asin_x,
    if(abs(x) > 1, 'nan'::DOUBLE, acos(x)) AS acos_x,
    atan(x) AS atan_x,
    sinh(x) AS sinh_x, cosh(x) AS cosh_x, tanh(x) AS tanh_x,
    atan2(x, 2) AS angle,
    1 / cos(x) AS sec_x,
    if(x = 0, 'inf'::DOUBLE, 1 / sin(x)) AS csc_x,
    if(x = 0, 'inf'::DOUBLE, 1 / tan(x)) AS cot_x,
    if(abs(inverse) > 1, 'nan'::DOUBLE, acos(inverse)) AS asec_x,
    if(abs(inverse) > 1, 'nan'::DOUBLE, asin(inverse)) AS acsc_x,
    atan(inverse) AS acot_x
FROM operands
