SELECT * FROM {{position_reports}} WHERE age = 1
