select history_id, currency_id, valid_from, valid_to, if(valid_to < valid_from, 'INVERTED', 'OVERLAP') as fault,
       if(fault = 'INVERTED', null, max(valid_to) filter (valid_to >= valid_from) over (
           partition by currency_id order by valid_from rows between unbounded preceding and 1 preceding
       )) as covered_until
from rate_history qualify fault = 'INVERTED' or covered_until >= valid_from
