-- The package-stage envelope of every stored package.
SELECT uid,
       CAST(json_object(
           'stage', 'package',
           'start_time', strftime(load_date, '%Y-%m-%d %H:%M:%S'),
           'end_time', strftime(load_date, '%Y-%m-%d %H:%M:%S'),
           'data', CASE WHEN json_valid(package) THEN CAST(package AS JSON) END,
           'logs', 'Data package created successfully',
           'meta', json_object('table_name', table_name, 'package_uid', uid, 'package_number', package_number,
                               'packages_total', packages_total)
       ) AS VARCHAR) AS envelope
FROM stored_packages
