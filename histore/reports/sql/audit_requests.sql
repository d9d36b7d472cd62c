-- A null id gives a null hash here, which matches nothing.
SELECT
    *,
    sha256(CAST(customer_id AS VARCHAR)) AS asked_customer,
    sha256(CAST(order_id AS VARCHAR)) AS asked_order
FROM asof_requests
