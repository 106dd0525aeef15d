select spec_table, cast(count(*) as integer) as n_columns,
       (min(column_position) = 1 and max(column_position) = count(*)
        and count(distinct column_position) = count(*) and count(column_position) = count(*)) as positions_ok,
       count(distinct case when spec_table = 'close_approach_data'
                           then regexp_extract(column_name, '^[^.]+') else regexp_extract(column_name, '[^.]+$') end)
           = count(*) as names_ok,
       coalesce(bool_and(column_type in ('int8', 'int16', 'int32', 'int64', 'float32', 'float64', 'bool',
                                         'string', 'datetime64[ns]')), false) as types_ok
from column_specs group by spec_table
