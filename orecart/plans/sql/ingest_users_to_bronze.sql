-- Bronze holds the source's users unchanged.
SELECT *, DATE '2026-08-05' AS snapshot_date, 'postgres_ecommerce_db/users/year=2026/month=08/day=05' AS folder
FROM shop_users
