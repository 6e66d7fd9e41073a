select (row_number() over (order by rate_date desc, currency nulls first, target_id nulls first))::int as place, *
from {{audit_history}} where status <> 'OK' qualify place <= 50
