select file_name, line_no, first_line_no, occurrence from {{csv_records}} where occurrence > 1
