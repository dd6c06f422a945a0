-- Labelled drive readouts from 60 days before the failure to the day itself.
SELECT * FROM labelled_drive_rows WHERE days_to_failure BETWEEN 0 AND 60
