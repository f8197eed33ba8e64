SELECT * EXCLUDE (file_name) FROM ${detail_by_settings} WHERE file_name = 'conf.json'
