SELECT * FROM $build_models WHERE layer = 'staging'
