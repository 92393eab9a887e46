SELECT * EXCLUDE (file_name, age, nets) FROM export_records WHERE age = 1
