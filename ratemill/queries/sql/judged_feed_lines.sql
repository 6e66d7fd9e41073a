-- Each data line with its fields and its first fault.
with layout as (
    select generate_subscripts(specs, 1) as place, split_part(unnest(specs), ' ', 1) as field_name,
           split_part(unnest(specs), ' ', 2) as form
    from (select regexp_split_to_array(
        'KEY 22, FREQ 1, CURRENCY 5, CURRENCY_DENOM 3, EXR_TYPE 4, EXR_SUFFIX 1, TIME_PERIOD date, OBS_VALUE decimal,
         OBS_STATUS 1, OBS_CONF 50, OBS_PRE_BREAK 50, OBS_COM 50, TIME_FORMAT 3, BREAKS 50, COLLECTION 1,
         COMPILING_ORG 50, DISS_ORG 50, DOM_SER_IDS 50, PUBL_CB 50, PUBL_MU 50, PUBL_PUBLIC 50, UNIT_INDEX_BASE 8,
         COMPILATION 50, COVERAGE 50, DECIMALS smallint, NAT_TITLE 50, SOURCE_AGENCY 3, SOURCE_PUB 50, TITLE 100,
         TITLE_COMPL 100, UNIT 5, UNIT_MULT smallint', ',\s+') as specs)
), data_lines as materialized (
    from {{split_lines text_lines=landing_lines}} where line_no > 1
), faults as (
    select file_id, line_no, place, field_name, case
        when v = '' then if(field_name in ('KEY', 'CURRENCY', 'TIME_PERIOD'), 1, null)
        when form = 'date' then
            if(regexp_full_match(v, '\d{4}-\d\d-\d\d') and try_cast(v as date) >= date '0001-01-01', null, 2)
        when form = 'decimal' then if(regexp_full_match(v, '-?\d{1,12}(\.\d{1,6})?'), null, 3)
        when form = 'smallint' then if(regexp_full_match(v, '-?\d+') and try_cast(v as smallint) is not null, null, 3)
        when length(v) > try_cast(form as int) then 4 end as severity
    from (select file_id, line_no, unnest(f) as v, generate_subscripts(f, 1) as place from data_lines where len(f) = 32)
    join layout using (place)
)
select data_lines.*, field_name,
       if(len(f) = 32, ['MISSING_REQUIRED', 'BAD_DATE', 'BAD_NUMBER', 'TOO_LONG'][severity], 'MALFORMED') as reason
from data_lines left join (
    from faults where severity is not null
    qualify row_number() over (partition by file_id, line_no order by severity, place) = 1
) using (file_id, line_no)
