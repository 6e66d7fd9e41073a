-- The history after merging the days of `merge_span` (first_day, last_day). New rows have no id.
select history_id, currency_id, valid_from,
       case when h.valid_to is null then 'INSERTED'
            when s.fits and (s.rate, new_inverse, s.valid_to) is distinct from (h.rate, h.inverse_rate, h.valid_to)
            then 'UPDATED' else 'KEPT' end as action,
       coalesce(s.valid_to, h.valid_to) as valid_to, coalesce(s.rate, h.rate) as rate,
       if(action = 'KEPT', h.inverse_rate, new_inverse) as inverse_rate,
       if(action = 'KEPT', h.modified_by, 'etl') as modified_by,
       if(action = 'INSERTED', timestamp '2026-02-28 18:00:00', h.created_at) as created_at,
       if(action = 'KEPT', h.updated_at, timestamp '2026-02-28 18:00:00') as updated_at
from (select columns(lambda name: name <> 'action') from rate_history) h
full join (
    from {{source_history_rows}} semi join merge_span on time_period between first_day and last_day where fits
) s using (currency_id, valid_from)
