SELECT seq_no, order_id, channel, coupon_code, gift_wrap, shipping_fee
FROM drifting_orders LEFT JOIN (
    SELECT seq_no,
        max(written) FILTER (name = 'order_id' AND kind = 'VARCHAR') AS order_id,
        max(written) FILTER (name = 'channel' AND kind = 'VARCHAR') AS channel,
        max(written) FILTER (name = 'coupon_code' AND kind = 'VARCHAR') AS coupon_code,
        max(written) FILTER (name = 'gift_wrap' AND kind = 'BOOLEAN')::BOOLEAN AS gift_wrap,
        max(written) FILTER (name = 'shipping_fee' AND kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
            ::DOUBLE AS shipping_fee
    FROM outlet_fields GROUP BY seq_no
) USING (seq_no)
