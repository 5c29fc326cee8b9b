SELECT
    order_id,
    coalesce(sum(p.payment_value), 0)::DECIMAL(18, 2) AS payment_value,
    max(payment_installments) AS payment_installments,
    first(p.payment_type ORDER BY p.payment_value DESC NULLS LAST, payment_sequential DESC)
        AS payment_type,
    count(DISTINCT p.payment_type) AS n_payment_types,
    max((p.payment_type IS NOT DISTINCT FROM 'voucher')::INTEGER) AS used_voucher
FROM order_payments p
GROUP BY order_id
