select file_name, position, line_no, column_name, converted, if(converted, moment, null) as parsed_at
from {{typed_cells}} where converted is not null
