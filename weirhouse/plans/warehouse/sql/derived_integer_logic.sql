-- uses: ods_order_load
SELECT
    line_seq,
    gcd(abs(a), abs(b)) AS common_divisor,
    try_cast(abs(a::HUGEINT * b) // nullif(common_divisor, 0) AS BIGINT) AS common_multiple,
    CASE WHEN a <= 0 THEN 1 WHEN a <= 20 THEN factorial(a::INTEGER) END::BIGINT AS a_factorial,
    a & b AS and_bits,
    a | b AS or_bits,
    ~a AS not_bits,
    a * 8 AS left_bits,
    a >> 1 AS right_bits,
    (a >> 1) & 9223372036854775807 AS unsigned_bits,
    (a >= 3 AND NOT b = 0) OR b > 20000 AS is_bulk
FROM (SELECT line_seq, quantity::BIGINT AS a, floor(price * 100)::BIGINT AS b FROM ods_order_load)
