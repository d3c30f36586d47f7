-- uses: ods_order_load
SELECT
    line_seq,
    quantity::DOUBLE * price::DOUBLE AS goods,
    coalesce(tax_amount::DOUBLE, 0) + coalesce(logistics_amount::DOUBLE, 0) AS charges,
    coalesce(copon_discount_amount::DOUBLE, 0) + coalesce(system_discount_amount::DOUBLE, 0) AS discounts,
    goods + charges - discounts AS payable
FROM ods_order_load
