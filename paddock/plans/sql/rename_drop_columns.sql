-- Bronze drivers with dob renamed and url dropped.
SELECT driverId, driverRef, number, code, forename, surname, dob AS date_of_birth, nationality, _source_file, _ingested_at
FROM driver_files
