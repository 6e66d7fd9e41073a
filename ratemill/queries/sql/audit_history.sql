select * exclude (currency_id, day) from {{whole_audit}} where day between '2021-02-28' and '2026-02-28'
