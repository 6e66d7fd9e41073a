select currency_id, valid_from,
       (select coalesce(max(history_id), 0) from rate_history) + row_number() over (order by currency_id, valid_from)
           as history_id
from {{source_history_rows}} anti join rate_history using (currency_id, valid_from)
